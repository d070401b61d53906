SELECT field AS column_name,
       CASE WHEN bool_and(kind = 'NULL') THEN 'string'
            WHEN bool_and(kind = 'NULL' OR kind IN ('BIGINT', 'UBIGINT')
                          AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
            ELSE 'string' END AS data_type,
       count(*) FILTER (kind <> 'NULL') AS filled,
       (SELECT count(*) FROM feed_records) - filled AS nulls,
       CASE WHEN data_type IN ('bigint', 'double') THEN sum(TRY_CAST(value AS DOUBLE)) END AS total
FROM feed_values
GROUP BY field
