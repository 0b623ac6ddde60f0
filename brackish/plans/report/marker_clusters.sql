WITH zoomed AS (
    SELECT layer, lat, long, unnest(range(19))::INT AS zoom,
           radians(greatest(least(lat, 85.0511287798), -85.0511287798)) AS p
    FROM (SELECT * FROM station_markers UNION ALL SELECT * FROM facility_markers)
), placed AS (
    SELECT *,
           floor(256 * pow(2, zoom) * (long + 180) / 360 / 80)::BIGINT AS cell_x,
           floor(256 * pow(2, zoom) * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 / 80)::BIGINT
               AS cell_y
    FROM zoomed
)
SELECT layer, zoom, cell_x, cell_y, count(*) AS n, avg(lat) AS lat, avg(long) AS long,
       CASE WHEN n < 10 THEN 'small' WHEN n < 100 THEN 'medium' ELSE 'large' END AS size_class
FROM placed
GROUP BY layer, zoom, cell_x, cell_y
