-- The fields of every non-empty line of the landed text files, with missing fields as null.
WITH texts AS (
    SELECT file_name,
           list_filter(regexp_split_to_array(regexp_replace(body_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line != '') AS lines
    FROM landed_files
    WHERE file_name GLOB '*.txt' AND body_text != 'NA'
), numbered AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM texts
)
SELECT file_name, line_no,
       [nullif(nullif(field, ''), 'NA') FOR field IN string_split(line, chr(9))] AS texts,
       [CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(field AS DOUBLE))
             THEN try_cast(field AS DOUBLE) END
        FOR field IN string_split(line, chr(9))] AS numbers
FROM numbered
