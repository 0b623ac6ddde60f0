-- The landing manifest. SQL cannot open a workbook, so its status and number of rows are null.
WITH files AS (
    SELECT file_name, split_part(file_name, '/', -1) AS own_name,
           coalesce(body_bytes, encode(body_text), ''::BLOB) AS content,
           CASE WHEN own_name GLOB '*WQP*' THEN 'portal'
                WHEN own_name GLOB 'chesapeake_*.txt' THEN 'profiles'
                WHEN own_name GLOB 'hand_sites_*.txt' THEN 'hand_sites'
                WHEN own_name GLOB 'buzzards_*.xlsx' THEN 'samples'
                WHEN own_name GLOB 'ridoh_*.xlsx' THEN 'sites'
                ELSE 'other' END AS kind
    FROM landed_files
), loaded AS (
    SELECT file_name, 'portal' AS kind FROM ingest_wqp_files
    UNION ALL SELECT file_name, 'profiles' FROM ingest_ragged_tsv
    UNION ALL SELECT file_name, 'hand_sites' FROM landed_tab_fields
), counted AS (
    SELECT files.*, CASE WHEN kind NOT IN ('samples', 'sites') THEN coalesce(n, 0) END AS n_rows
    FROM files
    LEFT JOIN (SELECT file_name, kind, count(*) AS n FROM loaded GROUP BY ALL)
        USING (file_name, kind)
)
SELECT file_name, kind,
       CASE WHEN kind = 'other' THEN 'ignored' WHEN n_rows > 0 THEN 'used'
            WHEN n_rows = 0 THEN 'no_rows' END AS status,
       n_rows, octet_length(content) AS n_bytes,
       nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM counted
