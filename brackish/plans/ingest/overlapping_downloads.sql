WITH held AS (
    SELECT file_name, count(*) AS copies,
           min(file_name) OVER (PARTITION BY stn_id, characteristic, date, timestamp, value, unit)
               AS source
    FROM ingest_wqp_files
    GROUP BY file_name, stn_id, characteristic, date, timestamp, value, unit
), totals AS (
    SELECT file_name, sum(copies)::BIGINT AS n_records, count(*) AS n_results,
           count(*) FILTER (source != file_name) AS n_known
    FROM held GROUP BY file_name
), largest AS (
    SELECT file_name, source, count(*) AS n
    FROM held WHERE source != file_name GROUP BY file_name, source
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, source) = 1
)
SELECT totals.*, source AS main_source, coalesce(n, 0) AS n_from_main,
       n_known = n_results AS redundant
FROM totals LEFT JOIN largest USING (file_name)
