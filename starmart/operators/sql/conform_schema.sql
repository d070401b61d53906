SELECT site_code, tanggal, CAST(revision_id AS VARCHAR) AS revision_id,
       CAST(issued_at AS DATE) AS issued_at,
       CAST(confirmation_meninggal AS DOUBLE) AS confirmation_meninggal,
       CAST(confirmation_sembuh AS DOUBLE) AS confirmation_sembuh
FROM report_revisions
