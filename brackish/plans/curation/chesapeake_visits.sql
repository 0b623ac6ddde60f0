SELECT station AS stn_id, date, timestamp,
       avg(measure_value) FILTER (parameter_name = 'WTEMP') AS "TEMP",
       avg(measure_value) FILTER (parameter_name = 'DO') AS "DO",
       avg(measure_value) FILTER (parameter_name = 'PH') AS "PH",
       avg(measure_value) FILTER (parameter_name = 'SALINITY') AS "SAL",
       max(total_depth) AS depth,
       count(*) AS n_rows
FROM typed_chesapeake_results
WHERE layer = 'S '
GROUP BY ALL
