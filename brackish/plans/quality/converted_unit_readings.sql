SELECT * FROM (
    SELECT row_id, stn_id, date, timestamp,
           CASE characteristic_name WHEN 'Salinity' THEN 'SAL'
                                    WHEN 'Temperature, water' THEN 'TEMP'
                                    WHEN 'Dissolved oxygen (DO)' THEN 'DO' END AS measure,
           CASE measure || ' in ' || measure_unit_code
               WHEN 'TEMP in deg F' THEN (value - 32) / 1.8
               WHEN 'DO in ppm' THEN value
               WHEN 'SAL in ppth' THEN value
               WHEN 'SAL in ppm' THEN value / 1000
           END AS value,
           measure_unit_code AS from_unit
    FROM typed_wqp_results
)
WHERE value IS NOT NULL
