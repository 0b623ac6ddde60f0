-- Field and lab results with missing cells as null, and their code, number, date and time read.
WITH cells AS (
    SELECT row_id, nullif(nullif(COLUMNS(* EXCLUDE (row_id)), ''), 'NA') FROM ridoh_results
)
SELECT *,
       regexp_replace(parameter_label, '(?s).* - ', '') AS code,
       coalesce(code IN ('00011', '00300', '00400', '00480'), false) AS wanted,
       wanted AND coalesce(qualifier_code NOT IN ('N', 'U', 'I', 'V'), true) AS accepted,
       CASE WHEN regexp_full_match(concentration, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(concentration AS DOUBLE))
            THEN try_cast(concentration AS DOUBLE) END AS value,
       try_strptime(regexp_extract(date_of_sample, '^ *(\d\d?/\d\d?/\d{4})(\D|$)', 1),
                    '%m/%d/%Y')::DATE AS date,
       try_cast(regexp_extract(sample_time, '^ *(\d\d?):(\d\d?):(\d\d?)(?:\D|$)', ['h', 'm', 's'])
                AS STRUCT(h INT, m INT, s INT)) AS clock,
       CASE WHEN (clock).m < 60 AND (clock).s < 60 AND clock <= {'h': 24, 'm': 0, 's': 0}
            THEN (clock).h * 3600 + (clock).m * 60 + (clock).s END AS seconds
FROM cells
