-- The curated portal rows, each with the download that it was averaged from.
WITH visits AS (
    SELECT source_file, stn_id, date, timestamp,
           avg(value) FILTER (characteristic_name = 'Temperature, water') AS "TEMP",
           avg(value) FILTER (characteristic_name = 'Dissolved oxygen (DO)') AS "DO",
           avg(value) FILTER (characteristic_name = 'pH') AS "PH",
           avg(value) FILTER (characteristic_name = 'Salinity') AS "SAL"
    FROM typed_wqp_results
    WHERE wanted AND unit_accepted
    GROUP BY ALL
)
SELECT source_file, v.stn_id, location, town, "TEMP", "DO", "PH", "SAL", NULL::DOUBLE AS depth,
       lat, long, 'WQP' AS coalition, date, timestamp
FROM visits v
LEFT JOIN typed_wqp_sites s ON v.stn_id IS NOT DISTINCT FROM s.stn_id
