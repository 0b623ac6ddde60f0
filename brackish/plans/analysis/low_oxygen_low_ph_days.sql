WITH days AS (
    SELECT coalition, stn_id, date, bool_or("DO" < 5) AS low_do, bool_or("PH" < 7.5) AS low_ph
    FROM typed_archive
    WHERE stn_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
    HAVING count("DO") > 0 AND count("PH") > 0
)
SELECT coalition, stn_id, year(date)::INT AS year, count(*) AS n_days,
       count(*) FILTER (low_do) AS n_low_do, count(*) FILTER (low_ph) AS n_low_ph,
       count(*) FILTER (low_do AND low_ph) AS n_both
FROM days
GROUP BY ALL
