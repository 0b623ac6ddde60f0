SELECT row_id, source_file, received_at,
       nullif(nullif(COLUMNS(* EXCLUDE (row_id, source_file, received_at)), ''), 'NA')
FROM wqp_results
WHERE parameter_cd IN ('00003', '00010', '00300', '00400', '00480')
  AND monitoring_location_identifier IN (SELECT stn_id FROM typed_wqp_sites WHERE in_study)
