WITH firsts AS (
    SELECT * FROM series_by_watershed
    QUALIFY row_number() OVER (PARTITION BY site_no, parm_cd ORDER BY row_id) = 1
), offers AS (
    SELECT site_no, string_agg(parm_cd, ', ' ORDER BY row_id) AS params, count(*) AS times
    FROM firsts
    GROUP BY site_no
)
SELECT site_no, station_nm, huc, parm_cd, params, times,
       begin_date, end_date, loc_web_ds, dec_lat_va, dec_long_va
FROM firsts
JOIN offers USING (site_no)
WHERE times >= 3 AND end_date >= DATE '2019-01-01'
QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY row_id) = 1
