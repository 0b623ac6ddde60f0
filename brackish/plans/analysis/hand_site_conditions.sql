WITH sites AS (
    SELECT DISTINCT stn_id, lat, long
    FROM hand_listed_sites
    WHERE abs(lat) <= 90 AND abs(long) <= 180
), near AS (
    SELECT s.stn_id, s.lat, s.long, avg_temp, avg_do, avg_ph, avg_sal,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(t.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(t.lat))
                 * pow(sin(radians(t.long - s.long) / 2), 2))))
               AS metres,
           1 / pow(greatest(metres, 100), 2) AS w
    FROM sites s
    -- Ten kilometres are under a tenth of a degree of latitude.
    JOIN station_summary t ON t.lat BETWEEN s.lat - 0.1 AND s.lat + 0.1
    WHERE t.stn_id IS NOT NULL AND abs(t.lat) <= 90 AND abs(t.long) <= 180 AND metres <= 10000
), estimates AS (
    SELECT s.stn_id, s.lat, s.long, count(metres) AS n_stations, min(metres) AS distance_m,
           sum(w * avg_temp) / sum(w) FILTER (avg_temp IS NOT NULL) AS est_temp,
           sum(w * avg_do) / sum(w) FILTER (avg_do IS NOT NULL) AS est_do,
           sum(w * avg_ph) / sum(w) FILTER (avg_ph IS NOT NULL) AS est_ph,
           sum(w * avg_sal) / sum(w) FILTER (avg_sal IS NOT NULL) AS est_sal
    FROM sites s
    LEFT JOIN near n ON n.stn_id IS NOT DISTINCT FROM s.stn_id AND n.lat = s.lat AND n.long = s.long
    GROUP BY s.stn_id, s.lat, s.long
)
SELECT stn_id, lat, long, n_stations, distance_m,
       if(abs(COLUMNS('^est_')) < 1e-9, 0, COLUMNS('^est_'))
FROM estimates
