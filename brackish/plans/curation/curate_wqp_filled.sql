WITH sites AS (
    SELECT * FROM typed_wqp_sites
    WHERE in_study
    QUALIFY row_number() OVER (PARTITION BY stn_id ORDER BY row_id) = 1
), results AS (
    SELECT row_id AS place, stn_id, date, value,
           CASE WHEN result_measure_value IS NOT NULL THEN kind END AS gives
    FROM typed_wqp_results
    WHERE coded
)
SELECT stn_id, location, town,
       first(value ORDER BY place) FILTER (gives = 'Temperature') AS "TEMP",
       first(value ORDER BY place) FILTER (gives = 'Oxygen') AS "DO",
       first(value ORDER BY place) FILTER (gives = 'pH') AS "PH",
       NULL::DOUBLE AS "SAL", NULL::DOUBLE AS depth, lat, long, 'WQP' AS coalition,
       date, date::TIMESTAMP AS timestamp
FROM results
JOIN sites USING (stn_id)
GROUP BY stn_id, location, town, lat, long, date
