WITH gauges AS (
    SELECT site_no, dec_lat_va AS north, dec_long_va AS east
    FROM nwis_catalog
    WHERE abs(dec_lat_va) <= 90 AND abs(dec_long_va) <= 180
    QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY row_id) = 1
), near AS MATERIALIZED (
    SELECT row_id, "DO" AS sample_do, date, site_no,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(north - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(north)) * pow(sin(radians(east - long) / 2), 2))))
               AS distance_m
    FROM typed_archive
    -- Ten kilometres are under a tenth of a degree of latitude.
    JOIN gauges ON north BETWEEN lat - 0.1 AND lat + 0.1
    WHERE "DO" IS NOT NULL AND abs(lat) <= 90 AND abs(long) <= 180 AND distance_m <= 10000
)
SELECT row_id, sample_do, site_no, distance_m, value_date AS gauge_date, daily_value AS gauge_do
FROM near
JOIN current_gauge_values USING (site_no)
WHERE parm_cd = '00300' AND stat_cd = '00003' AND daily_value IS NOT NULL
  AND value_date BETWEEN date - 7 AND date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_m, site_no, value_date DESC) = 1
