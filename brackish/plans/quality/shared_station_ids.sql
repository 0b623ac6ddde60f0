SELECT stn_id, coalition,
       count(*) OVER (PARTITION BY stn_id, coalition) AS n_rows,
       (count(DISTINCT coalition) OVER (PARTITION BY stn_id))::INT AS n_providers,
       location, lat, long,
       row_id = min(row_id) OVER (PARTITION BY stn_id) AS shown
FROM typed_archive
WHERE stn_id IS NOT NULL
QUALIFY n_providers > 1 AND row_id = min(row_id) OVER (PARTITION BY stn_id, coalition)
