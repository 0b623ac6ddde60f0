SELECT unnest(['plain', 'quoted']) AS style, * EXCLUDE (row_id) FROM typed_archive
