SELECT stn_id AS site, max(timestamp) AS end_date
FROM typed_wqp_results
WHERE wanted
GROUP BY stn_id
