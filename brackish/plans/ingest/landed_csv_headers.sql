-- The normalised names in the header of each portal file that has one.
SELECT file_name, [regexp_replace(field, '[^A-Za-z0-9]', '_', 'g') FOR field IN fields] AS names
FROM landed_csv_fields
WHERE record_no = 0
