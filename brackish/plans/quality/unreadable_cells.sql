WITH cells AS (
    SELECT 'wqp_results' AS table_name, row_id,
           unnest(['activity_start_date', 'activity_start_time', 'result_measure_value'])
               AS column_name,
           unnest([activity_start_date, activity_start_time, result_measure_value]) AS cell_text,
           unnest([date IS NULL, seconds IS NULL, value IS NULL]) AS lost
    FROM typed_wqp_results
    UNION ALL
    SELECT 'buzzards_samples', row_id, unnest(['samp_date', 'samp_time']),
           unnest([samp_date, samp_time]), unnest([date IS NULL, seconds IS NULL])
    FROM typed_buzzards_samples
    UNION ALL
    SELECT 'chesapeake_results', row_id, unnest(['sample_date', 'sample_time']),
           unnest([sample_date, sample_time]), unnest([date IS NULL, seconds IS NULL])
    FROM typed_chesapeake_results
    UNION ALL
    SELECT 'ridoh_results', row_id, unnest(['date_of_sample', 'sample_time', 'concentration']),
           unnest([date_of_sample, sample_time, concentration]),
           unnest([date IS NULL, seconds IS NULL, value IS NULL])
    FROM typed_ridoh_results
)
SELECT table_name, column_name, cell_text, count(*) AS n, min(row_id) AS first_row_id
FROM cells
WHERE lost AND cell_text IS NOT NULL
GROUP BY ALL
