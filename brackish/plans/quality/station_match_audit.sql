WITH ids AS (
    SELECT coalition, stn_id, false AS listed FROM export_station_ids
    UNION ALL SELECT 'WQP', stn_id, true FROM typed_wqp_sites
    UNION ALL SELECT coalition, stn_id, true FROM typed_provider_stations
              WHERE coalition IN ('buzzards', 'eyesonthebay', 'ridoh')
)
SELECT coalition, stn_id,
       count(*) FILTER (NOT listed) AS n_rows, count(*) FILTER (listed) AS n_listed,
       CASE WHEN n_listed = 0 THEN 'unlisted'
            WHEN n_rows = 0 THEN 'unused'
            WHEN n_listed > 1 THEN 'multiplied'
            ELSE 'ok' END AS status
FROM ids
GROUP BY coalition, stn_id
