WITH steps AS (
    SELECT snapshot_date AS later_date,
           lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier_date
    FROM (SELECT DISTINCT snapshot_date FROM facility_snapshots)
    QUALIFY earlier_date IS NOT NULL
), permits AS (
    SELECT * FROM typed_facility_snapshots
    WHERE pgm_sys_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pgm_sys_id, snapshot_date ORDER BY row_id DESC) = 1
), compared AS (
    SELECT later_date AS snapshot_date, pgm_sys_id,
           CASE WHEN a.row_id IS NULL THEN 'added'
                WHEN b.row_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               if(a.primary_name IS DISTINCT FROM b.primary_name, 'primary_name', NULL),
               if(a.location_address IS DISTINCT FROM b.location_address, 'location_address', NULL),
               if(a.state_code IS DISTINCT FROM b.state_code, 'state_code', NULL),
               if(a.latitude IS DISTINCT FROM b.latitude, 'latitude', NULL),
               if(a.longitude IS DISTINCT FROM b.longitude, 'longitude', NULL),
               if(a.facility_url IS DISTINCT FROM b.facility_url, 'facility_url', NULL)
           ) AS differing
    FROM (SELECT * FROM permits JOIN steps ON snapshot_date = earlier_date) a
    FULL JOIN (SELECT * FROM permits JOIN steps ON snapshot_date = later_date) b
         USING (later_date, pgm_sys_id)
)
SELECT snapshot_date, pgm_sys_id, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change != 'changed' OR differing != ''
