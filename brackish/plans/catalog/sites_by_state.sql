SELECT row_id, statecode[4:] AS state, stn_id AS site, location AS site_name,
       (SELECT count(*) FROM typed_wqp_results r WHERE coded AND r.stn_id = s.stn_id) AS n_results
FROM typed_wqp_sites s
WHERE in_study
