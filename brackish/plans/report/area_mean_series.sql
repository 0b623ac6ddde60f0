WITH bays AS (
    SELECT * FROM curate_buzzards UNION ALL SELECT * FROM curate_chesapeake
), busiest AS (
    SELECT coalition, location
    FROM bays
    WHERE location IS NOT NULL
    GROUP BY coalition, location
    QUALIFY row_number() OVER (PARTITION BY coalition ORDER BY count(*) DESC, location) <= 4
)
SELECT coalition, location AS area, timestamp AS ts,
       avg("DO") AS value, count(*) AS n, count(DISTINCT stn_id) AS n_stations
FROM bays
JOIN busiest USING (coalition, location)
WHERE "DO" IS NOT NULL AND timestamp BETWEEN TIMESTAMP '1992-01-02' AND TIMESTAMP '2020-01-02'
GROUP BY ALL
