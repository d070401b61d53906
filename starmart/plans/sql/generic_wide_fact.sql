SELECT row_number() OVER (ORDER BY case_id, area_id, period) AS id, area_id, case_id, period,
       sum(value) FILTER (NOT isnan(value)) AS total
FROM (SELECT CAST(l_suppkey AS VARCHAR) AS area_id, strftime(l_shipdate, '%Y-%m') AS period,
             unnest([1, 2, 3, 4]) AS case_id,
             unnest([l_quantity, l_extendedprice, l_discount, l_tax]) AS value
      FROM lineitem)
GROUP BY area_id, period, case_id
