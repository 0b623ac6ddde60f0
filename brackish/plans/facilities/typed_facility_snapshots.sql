-- The permit downloads with missing cells as null.
SELECT row_id, snapshot_date,
       nullif(nullif(COLUMNS(['pgm_sys_id', 'primary_name', 'location_address', 'state_code']),
                     ''), 'NA'),
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
       nullif(nullif(facility_url, ''), 'NA') AS facility_url
FROM facility_snapshots
