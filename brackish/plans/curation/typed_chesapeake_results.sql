-- Profile measurements with missing cells as null, and their date and time read.
WITH cells AS (
    SELECT row_id,
           nullif(nullif(COLUMNS(['station', 'sample_date', 'sample_time', 'layer',
                                  'parameter_name']),
                         ''), 'NA'),
           nullif(nullif(nullif(COLUMNS(['measure_value', 'total_depth', 'latitude', 'longitude']),
                                'nan'), 'inf'), '-inf')
    FROM chesapeake_results
)
SELECT *,
       try_strptime(regexp_extract(sample_date, '^ *(\d\d?/\d\d?/\d{4})(\D|$)', 1),
                    '%m/%d/%Y')::DATE AS date,
       try_cast(regexp_extract(sample_time, '^ *(\d\d?):(\d\d?):(\d\d?)(?:\D|$)', ['h', 'm', 's'])
                AS STRUCT(h INT, m INT, s INT)) AS clock,
       CASE WHEN (clock).m < 60 AND (clock).s < 60 AND clock <= {'h': 24, 'm': 0, 's': 0}
            THEN (clock).h * 3600 + (clock).m * 60 + (clock).s END AS seconds,
       date + to_seconds(seconds) AS timestamp
FROM cells
