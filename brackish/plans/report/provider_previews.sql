SELECT (row_number() OVER (PARTITION BY coalition ORDER BY row_id))::INT AS row_no,
       count(*) OVER (PARTITION BY coalition) AS total_rows,
       * EXCLUDE (row_id)
FROM typed_archive
QUALIFY row_no <= 6
