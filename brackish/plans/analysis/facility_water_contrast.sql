WITH station_months AS (
    SELECT nearest_id AS pgm_sys_id, measure, date_trunc('month', date) AS month, stn_id,
           distance_m <= 2000 AS is_near, avg(value) AS mean
    FROM archive_readings
    JOIN facilities_near_stations USING (stn_id)
    WHERE nearest_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT pgm_sys_id, measure, month, bool_or(is_near) AND bool_or(NOT is_near) AS paired,
           avg(mean) FILTER (is_near) AS near, avg(mean) FILTER (NOT is_near) AS far,
           list(stn_id) FILTER (is_near) AS near_ids, list(stn_id) FILTER (NOT is_near) AS far_ids
    FROM station_months
    GROUP BY pgm_sys_id, measure, month
)
SELECT pgm_sys_id, measure, count(*) FILTER (paired) AS n_months,
       coalesce(list_unique(flatten(list(near_ids) FILTER (paired))), 0)::BIGINT AS n_near,
       coalesce(list_unique(flatten(list(far_ids) FILTER (paired))), 0)::BIGINT AS n_far,
       avg(near) FILTER (paired) AS near_mean, avg(far) FILTER (paired) AS far_mean
FROM months
GROUP BY pgm_sys_id, measure
