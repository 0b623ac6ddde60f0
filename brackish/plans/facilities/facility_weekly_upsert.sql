SELECT * EXCLUDE (row_id, snapshot_date),
       min(snapshot_date) OVER (PARTITION BY pgm_sys_id) AS first_seen,
       snapshot_date AS last_seen,
       snapshot_date = (SELECT max(snapshot_date) FROM facility_snapshots) AS active
FROM typed_facility_snapshots
WHERE pgm_sys_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pgm_sys_id ORDER BY snapshot_date DESC, row_id DESC) = 1
