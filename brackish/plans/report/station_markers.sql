WITH layers(coalition, layer) AS (
    VALUES ('WQP', 'WQP'), ('buzzards', 'Buzzards Bay Coalition'),
           ('eyesonthebay', 'Eyes On the Bay'), ('ridoh', 'RI DOH'), ('manual', 'Hand-listed')
), printed AS (
    SELECT *, [coalesce(rtrim(rtrim(try_cast(mean::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '0'), '.'),
                        'NA')
               FOR mean IN [avg_temp, avg_sal, avg_do, avg_ph]] AS means
    FROM station_catalog
)
SELECT layer, lat, long,
       concat_ws(' ',
           '<br>Site Code: ', coalesce(stn_id, 'NA'),
           '<br>Location: ', coalesce(location, 'NA'),
           '<br>Mean Temperature: ', means[1],
           '<br>Mean Salinity: ', means[2],
           '<br>Mean DO: ', means[3],
           '<br>Mean pH: ', means[4],
           '<br>Deployment: ', coalesce(begin_date::VARCHAR, 'NA'),
           if(layer = 'WQP', 'to', ' to '), coalesce(end_date::VARCHAR, 'NA'),
           '<br>observations: ', coalesce(n::VARCHAR, 'NA')
       ) AS popup,
       true AS visible
FROM printed
JOIN layers USING (coalition)
WHERE abs(lat) <= 90 AND abs(long) <= 180
