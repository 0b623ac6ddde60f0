WITH busiest AS (
    SELECT stn_id, count(*) AS station_rows
    FROM curate_wqp
    WHERE stn_id IS NOT NULL
    GROUP BY stn_id
    ORDER BY station_rows DESC, stn_id
    LIMIT 4
)
SELECT stn_id, station_rows, location AS series, timestamp AS ts, "DO" AS value
FROM curate_wqp
JOIN busiest USING (stn_id)
WHERE "DO" IS NOT NULL AND timestamp BETWEEN TIMESTAMP '1992-01-02' AND TIMESTAMP '2020-01-02'
