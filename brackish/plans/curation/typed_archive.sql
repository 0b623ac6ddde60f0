-- The archive under the canonical names, with missing cells as null.
SELECT row_id,
       nullif(nullif(stn_id, ''), 'NA') AS stn_id,
       nullif(nullif(location_name, ''), 'NA') AS location,
       nullif(nullif(town, ''), 'NA') AS town,
       CASE WHEN isfinite(temp_c) THEN temp_c END AS "TEMP",
       CASE WHEN isfinite(do_mgl) THEN do_mgl END AS "DO",
       CASE WHEN isfinite(ph) THEN ph END AS "PH",
       CASE WHEN isfinite(sal) THEN sal END AS "SAL",
       CASE WHEN isfinite(depth_m) THEN depth_m END AS depth,
       CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(lon) THEN lon END AS long,
       coalition,
       obs_date AS date,
       obs_ts AS timestamp
FROM observation_archive
