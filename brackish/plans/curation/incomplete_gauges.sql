WITH needed AS (
    SELECT site_no, station_nm, params, unnest(['00010', '00300', '00400']) AS parm_cd
    FROM available_gauges
), delivered AS (
    SELECT * FROM nwis_daily
    WHERE stat_cd = '00003' AND value_date BETWEEN DATE '1992-01-01' AND DATE '2020-01-01'
)
SELECT site_no, station_nm, params, string_agg(parm_cd, ',' ORDER BY parm_cd) AS undelivered
FROM needed
ANTI JOIN delivered USING (site_no, parm_cd)
GROUP BY ALL
