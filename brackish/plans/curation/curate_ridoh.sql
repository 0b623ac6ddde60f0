WITH means AS (
    SELECT ww_id, date,
           avg(value) FILTER (code = '00011') AS "TEMP",
           avg(value) FILTER (code = '00300') AS "DO",
           avg(value) FILTER (code = '00400') AS "PH",
           avg(value) FILTER (code = '00480') AS "SAL"
    FROM typed_ridoh_results
    WHERE accepted
    GROUP BY ALL
), times AS (
    SELECT ww_id, date, (sum(seconds) // count(seconds))::BIGINT AS seconds
    FROM typed_ridoh_results
    GROUP BY ALL
)
SELECT m.ww_id AS stn_id, location, town, "TEMP", "DO", "PH", "SAL", NULL::DOUBLE AS depth,
       lat, long, 'ridoh' AS coalition, m.date, m.date + to_seconds(t.seconds) AS timestamp
FROM means m
LEFT JOIN times t ON t.ww_id IS NOT DISTINCT FROM m.ww_id AND t.date = m.date
LEFT JOIN typed_provider_stations s
       ON s.coalition = 'ridoh' AND s.stn_id IS NOT DISTINCT FROM m.ww_id
