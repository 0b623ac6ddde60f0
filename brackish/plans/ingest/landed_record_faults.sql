-- Like landed_csv_fields, this holds for files in which every quote closes.
WITH records AS (
    SELECT file_name, record_no, fields, len(names) AS n_columns,
           'monitoringlocationidentifier' AS station_header
    FROM landed_csv_fields JOIN landed_csv_headers USING (file_name)
    UNION ALL
    SELECT file_name, line_no - 1, texts, 9, 'station'
    FROM landed_tab_fields WHERE split_part(file_name, '/', -1) GLOB 'chesapeake_*'
    UNION ALL
    SELECT file_name, line_no, texts, 13, 'stn_id'
    FROM landed_tab_fields WHERE split_part(file_name, '/', -1) GLOB 'hand_sites_*'
), filled AS (
    SELECT *, [field FOR field IN fields IF field NOT IN ('', 'NA')] AS held
    FROM records WHERE record_no > 0
)
SELECT file_name, record_no,
       CASE WHEN list_contains([lower(trim(field, chr(65279) || '"')) FOR field IN held],
                               station_header) THEN 'header'
            WHEN contains(array_to_string(held, ''), chr(65533)) THEN 'bad_encoding'
            WHEN len(held) = 0 THEN 'no_values'
            WHEN len(fields) < n_columns THEN 'short'
            WHEN len(fields) > n_columns THEN 'long' END AS fault,
       len(fields)::INT AS n_fields, n_columns::INT AS n_columns
FROM filled
WHERE fault IS NOT NULL
