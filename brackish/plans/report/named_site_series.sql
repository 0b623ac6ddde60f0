WITH taken AS (
    SELECT location AS requested, * FROM curate_buzzards WHERE suffix(location, ' Inner')
    UNION ALL
    SELECT stn_id, * FROM curate_chesapeake
    WHERE suffix(stn_id, '.1')
      AND stn_id IN (SELECT station_id FROM provider_stations WHERE coalition = 'eyesonthebay')
)
SELECT coalition, requested, stn_id, location AS series, timestamp AS ts, "DO" AS value
FROM taken
WHERE "DO" IS NOT NULL AND timestamp BETWEEN TIMESTAMP '1992-01-02' AND TIMESTAMP '2020-01-02'
