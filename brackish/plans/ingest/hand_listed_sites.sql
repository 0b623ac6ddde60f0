SELECT texts[1] AS stn_id, texts[2] AS location,
       numbers[3] AS avg_temp, numbers[4] AS avg_do, numbers[5] AS avg_ph, numbers[6] AS avg_sal,
       numbers[7] AS depth, numbers[8] AS lat, numbers[9] AS long, texts[10] AS coalition,
       try_strptime(regexp_extract(texts[11], '^ *(\d{4}-\d\d?-\d\d?)(\D|$)', 1), '%Y-%m-%d')::DATE
           AS begin_date,
       try_strptime(regexp_extract(texts[12], '^ *(\d{4}-\d\d?-\d\d?)(\D|$)', 1), '%Y-%m-%d')::DATE
           AS end_date,
       CASE WHEN regexp_full_match(texts[13], '\d+') THEN try_cast(texts[13] AS BIGINT) END AS n
FROM landed_tab_fields
WHERE split_part(file_name, '/', -1) GLOB 'hand_sites_*'
