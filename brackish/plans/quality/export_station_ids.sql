-- The provider and station id of every row of the four exports.
SELECT 'WQP' AS coalition, stn_id FROM typed_wqp_results
UNION ALL SELECT 'buzzards', stn_id FROM typed_buzzards_samples
UNION ALL SELECT 'eyesonthebay', station FROM typed_chesapeake_results
UNION ALL SELECT 'ridoh', ww_id FROM typed_ridoh_results
