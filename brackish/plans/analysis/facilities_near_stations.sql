WITH stations AS (
    SELECT * FROM station_summary WHERE abs(lat) <= 90 AND abs(long) <= 180
), near AS (
    SELECT stn_id, pgm_sys_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(latitude - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude))
                 * pow(sin(radians(longitude - long) / 2), 2))))
               AS metres
    FROM stations
    -- Five kilometres are under a twentieth of a degree of latitude.
    JOIN wastewater_facilities ON latitude BETWEEN lat - 0.05 AND lat + 0.05
    WHERE pgm_sys_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND metres <= 5000
)
SELECT s.stn_id, count(DISTINCT pgm_sys_id) AS n_facilities,
       first(pgm_sys_id ORDER BY metres, pgm_sys_id) AS nearest_id, min(metres) AS distance_m
FROM stations s
LEFT JOIN near n ON n.stn_id IS NOT DISTINCT FROM s.stn_id
GROUP BY s.stn_id
