SELECT min(row_id) AS row_id, arg_min(source_file, row_id) AS source_file,
       monitoring_location_identifier, characteristic_name,
       activity_start_date, activity_start_time,
       result_measure_value, measure_unit_code, parameter_cd, result_comment,
       count(*) AS n_copies, count(DISTINCT source_file) AS n_files
FROM typed_wqp_results
GROUP BY ALL
