SELECT * EXCLUDE (row_id), 'archive' AS origin
FROM typed_archive a
WHERE NOT EXISTS (
    SELECT 1
    FROM combined_observations d
    WHERE d.coalition = a.coalition
      AND d.stn_id IS NOT DISTINCT FROM a.stn_id
      AND d.date IS NOT DISTINCT FROM a.date
)
UNION ALL
SELECT *, 'delivery' FROM combined_observations
