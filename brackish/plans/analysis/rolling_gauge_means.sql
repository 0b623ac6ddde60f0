SELECT site_no, parm_cd, value_date, daily_value,
       if(abs(avg(daily_value) OVER week) < 1e-9, 0, avg(daily_value) OVER week) AS mean_7,
       (count(*) OVER week)::INT AS n_7,
       if(abs(avg(daily_value) OVER month) < 1e-9, 0, avg(daily_value) OVER month) AS mean_30,
       (count(*) OVER month)::INT AS n_30
FROM current_gauge_values
WHERE stat_cd = '00003' AND daily_value IS NOT NULL
WINDOW week AS (PARTITION BY site_no, parm_cd ORDER BY value_date RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY site_no, parm_cd ORDER BY value_date RANGE INTERVAL 29 DAYS PRECEDING)
