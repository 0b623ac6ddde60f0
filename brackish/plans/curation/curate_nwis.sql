SELECT site_no AS stn_id, station_nm AS location, NULL::VARCHAR AS town,
       max(daily_value) FILTER (v.parm_cd = '00010') AS "TEMP",
       max(daily_value) FILTER (v.parm_cd = '00300') AS "DO",
       max(daily_value) FILTER (v.parm_cd = '00400') AS "PH",
       NULL::DOUBLE AS "SAL", NULL::DOUBLE AS depth, dec_lat_va AS lat, dec_long_va AS long,
       'NWIS' AS coalition, value_date AS date, value_date::TIMESTAMP AS timestamp
FROM current_gauge_values v
JOIN available_gauges USING (site_no)
WHERE stat_cd = '00003'
  AND v.parm_cd IN ('00003', '00010', '00300', '00400', '00480')
  AND value_date BETWEEN DATE '1992-01-01' AND DATE '2020-01-01'
  AND site_no NOT IN (SELECT site_no FROM incomplete_gauges)
GROUP BY site_no, station_nm, dec_lat_va, dec_long_va, value_date
