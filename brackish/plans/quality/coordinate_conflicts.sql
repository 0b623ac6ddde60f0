SELECT station, latitude AS latitude_x, longitude AS longitude_x,
       lat AS latitude_y, long AS longitude_y,
       count(DISTINCT row_id) AS n_rows,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat))
             * pow(sin(radians(long - longitude) / 2), 2))))
           AS distance_m
FROM typed_chesapeake_results
JOIN typed_provider_stations ON coalition = 'eyesonthebay' AND stn_id = station
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(lat) <= 90 AND abs(long) <= 180
  AND (latitude != lat OR longitude != long)
GROUP BY station, latitude, longitude, lat, long
