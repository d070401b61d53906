WITH RECURSIVE high AS (
    SELECT week_start, district_id, cases FROM district_weeks WHERE incidence >= 100
), links AS (
    SELECT kode_kab AS here, neighbour_kab AS there FROM district_borders
    UNION
    SELECT neighbour_kab, kode_kab FROM district_borders
), reached(week_start, start, district_id) AS (
    SELECT week_start, district_id, district_id FROM high
    UNION
    SELECT r.week_start, r.start, there
    FROM reached r
    JOIN links ON here = r.district_id AND there > r.start
    JOIN high h ON h.week_start = r.week_start AND h.district_id = there
)
SELECT week_start, district_id, cases, min(start) AS cluster_id,
       count(*) OVER (PARTITION BY week_start, min(start)) AS cluster_size
FROM high
JOIN reached USING (week_start, district_id)
GROUP BY week_start, district_id, cases
