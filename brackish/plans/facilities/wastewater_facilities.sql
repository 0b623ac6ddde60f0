SELECT * EXCLUDE (snapshot_date)
FROM typed_facility_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM facility_snapshots)
  AND state_code IN ('MA', 'RI', 'CT', 'NY', 'NJ', 'MD', 'DE', 'VA', 'PA')
  AND contains(primary_name, 'WASTEWATER TREATMENT FACILITY')
