SELECT (row_number() OVER (ORDER BY row_id))::INT AS row_no,
       count(*) OVER () AS total_rows,
       * EXCLUDE (row_id)
FROM wastewater_facilities
QUALIFY row_no <= 6
