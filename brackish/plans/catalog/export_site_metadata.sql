SELECT row_id, stn_id AS monitoring_location_identifier, location AS monitoring_location_name,
       town AS county_name, lat, long AS lon, statecode
FROM typed_wqp_sites
WHERE stn_id IN (SELECT stn_id FROM typed_wqp_results WHERE wanted)
