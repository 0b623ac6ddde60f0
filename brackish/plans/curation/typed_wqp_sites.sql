-- The portal's catalogue with missing cells as null.
SELECT row_id,
       nullif(nullif(monitoring_location_identifier, ''), 'NA') AS stn_id,
       nullif(nullif(monitoring_location_name, ''), 'NA') AS location,
       nullif(nullif(county_name, ''), 'NA') AS town,
       CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(lon) THEN lon END AS long,
       nullif(nullif(statecode, ''), 'NA') AS statecode,
       statecode IN ('US:44', 'US:25', 'US:09', 'US:34', 'US:10', 'US:24') AS in_study
FROM wqp_sites
