WITH months AS (
    SELECT coalition, stn_id, measure, date_trunc('month', date)::DATE AS month_start,
           avg(value) AS mean
    FROM archive_readings
    WHERE date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, avg(mean) OVER same_month AS usual, count(*) OVER same_month AS n_years
    FROM months
    WINDOW same_month AS (PARTITION BY coalition, stn_id, measure, month(month_start))
)
SELECT coalition, stn_id, measure, month_start,
       if(abs(mean) < 1e-9, 0, mean) AS mean_value,
       if(abs(usual) < 1e-9, 0, usual) AS norm,
       n_years,
       if(abs(mean - usual) < 1e-9, 0, mean - usual) AS anomaly
FROM compared
