WITH days AS (
    SELECT coalition, stn_id, date, count(*) AS n,
           date - lag(date) OVER (PARTITION BY coalition, stn_id ORDER BY date) AS gap
    FROM typed_archive
    WHERE stn_id IS NOT NULL AND date IS NOT NULL
    GROUP BY coalition, stn_id, date
), numbered AS (
    SELECT *, (count(*) FILTER (gap IS NULL OR gap > 90)
               OVER (PARTITION BY coalition, stn_id ORDER BY date))::INT AS deployment_no
    FROM days
)
SELECT coalition, stn_id, deployment_no, min(date) AS begin_date, max(date) AS end_date,
       count(*) AS n_days, sum(n)::BIGINT AS n_rows, first(gap ORDER BY date)::INT AS gap_days
FROM numbered
GROUP BY ALL
