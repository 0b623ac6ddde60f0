-- The curated volunteer rows, each with its sample's row_id.
SELECT row_id, b.stn_id, location, town,
       temp_c AS "TEMP", do_mgl AS "DO", ph AS "PH", sal_field AS "SAL", totdep_m AS depth,
       lat, long, 'buzzards' AS coalition, date, timestamp
FROM typed_buzzards_samples b
LEFT JOIN typed_provider_stations s ON s.coalition = 'buzzards' AND s.stn_id = b.stn_id
WHERE b.stn_id IS NOT NULL AND NOT flagged
