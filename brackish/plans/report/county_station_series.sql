WITH days AS (
    SELECT stn_id, date, avg(value) FILTER (characteristic_name = 'Dissolved oxygen (DO)') AS value
    FROM typed_wqp_results
    WHERE wanted AND unit_accepted AND stn_id IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT * FROM typed_wqp_sites QUALIFY row_id = min(row_id) OVER (PARTITION BY stn_id)
), ranked AS (
    SELECT statecode, town AS county, stn_id,
           (row_number() OVER (PARTITION BY statecode, town ORDER BY n DESC, stn_id))::INT
               AS station_rank,
           n AS station_days, location AS series
    FROM (SELECT stn_id, count(*) AS n FROM days GROUP BY stn_id)
    LEFT JOIN sites USING (stn_id)
)
SELECT ranked.*, date, value
FROM ranked
JOIN days USING (stn_id)
WHERE station_rank <= 4 AND value IS NOT NULL
  AND date BETWEEN DATE '1992-01-02' AND DATE '2020-01-02'
