SELECT characteristic_name AS characteristic, measure_unit_code AS unit, unit_accepted AS accepted,
       count(*) AS n_rows, count(DISTINCT stn_id) AS n_stations, count(value) AS n_numbers,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM typed_wqp_results
WHERE wanted
GROUP BY ALL
