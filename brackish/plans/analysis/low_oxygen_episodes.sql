WITH low_days AS (
    SELECT *, value_date - lag(value_date) OVER (PARTITION BY site_no ORDER BY value_date) AS gap
    FROM current_gauge_values
    WHERE parm_cd = '00300' AND stat_cd = '00003' AND daily_value < 5
), begun AS (
    SELECT *, max(if(gap = 1, NULL, value_date)) OVER (PARTITION BY site_no ORDER BY value_date)
                  AS begin_date
    FROM low_days
)
SELECT site_no, begin_date, max(value_date) AS end_date, count(*)::INT AS n_days,
       min(daily_value) AS min_do, first(value_date ORDER BY daily_value, value_date) AS min_date,
       avg(daily_value) AS mean_do
FROM begun
GROUP BY ALL
