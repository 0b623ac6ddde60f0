-- Portal results with missing cells as null, and their number, date and time read.
WITH cells AS (
    SELECT row_id, source_file,
           nullif(nullif(COLUMNS(* EXCLUDE (row_id, source_file, received_at)), ''), 'NA')
    FROM wqp_results
)
SELECT *,
       monitoring_location_identifier AS stn_id,
       characteristic_name IN
           ('Temperature, water', 'Dissolved oxygen (DO)', 'pH', 'Salinity', 'Oxygen') AS wanted,
       coalesce(measure_unit_code NOT IN ('ppth', 'deg F', '%', 'ppm'), false) AS unit_accepted,
       parameter_cd IN ('00003', '00010', '00300', '00400', '00480') AS coded,
       split_part(characteristic_name, ',', 1) AS kind,
       CASE WHEN regexp_full_match(result_measure_value,
                                   ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(result_measure_value AS DOUBLE))
            THEN try_cast(result_measure_value AS DOUBLE) END AS value,
       try_strptime(regexp_extract(activity_start_date, '^ *(\d{4}-\d\d?-\d\d?)(\D|$)', 1),
                    '%Y-%m-%d')::DATE AS date,
       try_cast(regexp_extract(activity_start_time, '^ *(\d\d?):(\d\d?):(\d\d?)(?:\D|$)',
                               ['h', 'm', 's']) AS STRUCT(h INT, m INT, s INT)) AS clock,
       CASE WHEN (clock).m < 60 AND (clock).s < 60 AND clock <= {'h': 24, 'm': 0, 's': 0}
            THEN (clock).h * 3600 + (clock).m * 60 + (clock).s END AS seconds,
       date + to_seconds(seconds) AS timestamp
FROM cells
