SELECT station AS stn_id, location, town,
       CASE WHEN parameter_name = 'WTEMP' THEN measure_value END AS "TEMP",
       CASE WHEN parameter_name = 'DO' THEN measure_value END AS "DO",
       CASE WHEN parameter_name = 'PH' THEN measure_value END AS "PH",
       CASE WHEN parameter_name = 'SALINITY' THEN measure_value END AS "SAL",
       total_depth AS depth, latitude AS lat, longitude AS long,
       'eyesonthebay' AS coalition, date, timestamp
FROM typed_chesapeake_results
LEFT JOIN typed_provider_stations s
       ON s.coalition = 'eyesonthebay' AND s.stn_id IS NOT DISTINCT FROM station
WHERE layer = 'S '
