SELECT coalition, stn_id, measure, month(date)::INT AS month,
       count(*) AS n, count(DISTINCT year(date)) AS n_years,
       if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean_value,
       stddev_samp(value) AS sd_value, min(value) AS min_value, max(value) AS max_value
FROM archive_readings
WHERE date IS NOT NULL
GROUP BY ALL
