WITH problems AS (
    SELECT mart_id, fact, CAST(sum(copies) AS BIGINT) AS stored_rows,
           count(*) FILTER (problem = 'missing') AS missing,
           count(*) FILTER (problem = 'unexpected') AS unexpected,
           count(*) FILTER (problem = 'repeated') AS repeated,
           count(*) FILTER (problem = 'wrong_total') AS wrong_total
    FROM office_rows
    GROUP BY ALL
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY mart_id, fact) AS size,
           EXISTS (SELECT 1 FROM office_dimensions d
                   WHERE d.mart_id = f.mart_id AND d.dimension = 'dim_' || split_part(fact, '_', 1)
                     AND d.area_id IS NOT DISTINCT FROM f.area_id) AS has_area,
           EXISTS (SELECT 1 FROM office_dimensions d
                   WHERE d.mart_id = f.mart_id AND d.dimension = 'dim_case'
                     AND d.case_id IS NOT DISTINCT FROM f.case_id) AS has_case
    FROM office_facts f
), stored AS (
    SELECT mart_id, fact, count(*) - count(DISTINCT id) FILTER (id BETWEEN 1 AND size) AS unused_ids,
           count(DISTINCT [area_id]) FILTER (NOT has_area)
               + count(DISTINCT [case_id]) FILTER (NOT has_case) AS unlisted
    FROM marked
    GROUP BY ALL
)
SELECT problems.*, coalesce(unused_ids, 0) AS bad_ids, coalesce(unlisted, 0) AS orphans,
       missing + unexpected + repeated + wrong_total + bad_ids + orphans = 0 AS is_sound
FROM problems LEFT JOIN stored USING (mart_id, fact)
