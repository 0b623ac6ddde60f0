-- The shared station list with missing cells as null.
SELECT coalition,
       nullif(nullif(station_id, ''), 'NA') AS stn_id,
       nullif(nullif(site_name, ''), 'NA') AS location,
       nullif(nullif(town, ''), 'NA') AS town,
       CASE WHEN isfinite(latitude) THEN latitude END AS lat,
       CASE WHEN isfinite(longitude) THEN longitude END AS long
FROM provider_stations
