SELECT file_name, line_no - 1 AS record_no, len(texts)::INT AS n_fields,
       texts[1] AS station, texts[2] AS sample_date, texts[3] AS sample_time, texts[4] AS layer,
       texts[5] AS parameter_name, numbers[6] AS measure_value, numbers[7] AS total_depth,
       numbers[8] AS latitude, numbers[9] AS longitude
FROM landed_tab_fields
WHERE split_part(file_name, '/', -1) GLOB 'chesapeake_*' AND line_no > 1
