-- The unquoted fields of every record of the portal files. A file's header is its record 0.
WITH texts AS (
    SELECT file_name,
           regexp_extract_all(regexp_replace(body_text, '^\x{FEFF}', ''),
                              '("[^"]*"|[^"\r\n])+') AS records
    FROM landed_files
    WHERE contains(split_part(file_name, '/', -1), 'WQP') AND body_text != 'NA'
), numbered AS (
    SELECT file_name, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM texts
)
SELECT file_name, record_no,
       [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
FROM numbered
