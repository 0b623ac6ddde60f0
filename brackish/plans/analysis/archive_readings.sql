-- One row per reading of a known station in the archive.
SELECT * FROM (
    SELECT coalition, stn_id, date,
           unnest(['temp_c', 'do_mgl', 'ph', 'sal']) AS measure,
           unnest(["TEMP", "DO", "PH", "SAL"]) AS value
    FROM typed_archive
)
WHERE stn_id IS NOT NULL AND value IS NOT NULL
