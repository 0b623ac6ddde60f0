SELECT 'WQP' AS coalition, row_id, if(wanted, 'unit', 'parameter') AS reason
FROM typed_wqp_results WHERE (wanted AND unit_accepted) IS NOT TRUE
UNION ALL
SELECT 'buzzards', row_id, if(flagged, 'qc_code', 'no_station')
FROM typed_buzzards_samples WHERE flagged OR stn_id IS NULL
UNION ALL
SELECT 'eyesonthebay', row_id, 'layer'
FROM typed_chesapeake_results WHERE layer IS DISTINCT FROM 'S '
UNION ALL
SELECT 'ridoh', row_id, if(wanted, 'qualifier', 'parameter')
FROM typed_ridoh_results WHERE NOT accepted
