SELECT * REPLACE (
    nullif(nullif(station_nm, ''), 'NA') AS station_nm,
    nullif(nullif(stat_cd, ''), 'NA') AS stat_cd,
    nullif(nullif(loc_web_ds, ''), 'NA') AS loc_web_ds,
    CASE WHEN isfinite(dec_lat_va) THEN dec_lat_va END AS dec_lat_va,
    CASE WHEN isfinite(dec_long_va) THEN dec_long_va END AS dec_long_va
)
FROM nwis_catalog
WHERE data_type_cd = 'dv'
  AND parm_cd IN ('00010', '00300', '00400', '00480')
  -- The study watersheds.
  AND huc IN ('01080205', '01090002', '01090004', '01100003', '01100004', '01100005', '01100006',
              '02030101', '02030102', '02030203', '02040202', '02040204', '02040205', '02040206',
              '02040207', '02060001', '02060002', '02060003', '02060004', '02060005', '02060006',
              '02070010', '02070011', '02080101', '02080102', '02080104', '02080107', '02080108',
              '02080110', '02080111', '02080206')
