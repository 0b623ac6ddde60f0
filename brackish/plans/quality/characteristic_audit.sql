WITH names AS (
    SELECT characteristic_name AS characteristic, coalesce(wanted, false) AS wanted,
           count(*) AS n_rows
    FROM typed_wqp_results
    GROUP BY ALL
)
SELECT characteristic, wanted,
       CASE WHEN NOT wanted THEN
           CASE lower(regexp_extract(characteristic, '^[A-Za-z]+'))
               WHEN 'temperature' THEN 'Temperature, water'
               WHEN 'dissolved' THEN 'Dissolved oxygen (DO)'
               WHEN 'ph' THEN 'pH'
               WHEN 'salinity' THEN 'Salinity'
               WHEN 'oxygen' THEN 'Oxygen'
           END
       END AS resembles,
       n_rows
FROM names
