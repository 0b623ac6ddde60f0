SELECT DISTINCT station, sample_date, sample_time, layer, parameter_name,
                measure_value, total_depth, latitude, longitude
FROM typed_chesapeake_results
