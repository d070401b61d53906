WITH spellings AS (
    SELECT kode_prov, nama_kab, nullif(kode_kab, '') AS code, count(*) AS uses,
           lower(trim(nama_kab, ' ')) AS plain
    FROM case_reports
    WHERE kode_prov IS NOT NULL AND nama_kab IS NOT NULL
    GROUP BY ALL
), alphabet AS (
    -- DuckDB counts edits in bytes, so each non-ASCII character is swapped for a spare single byte.
    SELECT coalesce(string_agg(letter, '' ORDER BY place), '') AS wide,
           coalesce(string_agg(chr(CAST(place AS INTEGER)), '' ORDER BY place), '') AS narrow
    FROM (SELECT letter, row_number() OVER (ORDER BY letter) AS place
          FROM (SELECT DISTINCT unnest(regexp_extract_all(plain, '[^\x00-\x7f]')) AS letter
                FROM spellings))
), narrowed AS (
    SELECT *, translate(plain, (SELECT wide FROM alphabet), (SELECT narrow FROM alphabet)) AS text
    FROM spellings
), nearest AS (
    SELECT u.kode_prov, u.nama_kab, c.code, levenshtein(u.text, c.text) AS distance,
           sum(c.uses) AS votes
    FROM narrowed u
    JOIN narrowed c ON c.kode_prov = u.kode_prov AND u.code IS NULL AND c.code IS NOT NULL
    WHERE distance <= 2
    GROUP BY u.kode_prov, u.nama_kab, c.code, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY u.kode_prov, u.nama_kab)
)
SELECT kode_prov AS province_id, nama_kab AS district_name, uses AS row_count,
       first(nearest.code ORDER BY votes DESC, nearest.code) AS district_id,
       CAST(min(distance) AS INTEGER) AS distance, count(nearest.code) AS candidates
FROM spellings
LEFT JOIN nearest USING (kode_prov, nama_kab)
WHERE spellings.code IS NULL
GROUP BY kode_prov, nama_kab, uses
