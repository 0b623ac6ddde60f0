WITH layers AS (
    SELECT station, date, parameter_name, layer, avg(measure_value) AS mean
    FROM typed_chesapeake_results
    WHERE measure_value IS NOT NULL AND parameter_name IN ('WTEMP', 'DO', 'PH', 'SALINITY')
    GROUP BY ALL
)
SELECT station, date, parameter_name, s.mean AS surface_value, b.mean AS bottom_value,
       if(abs(s.mean - b.mean) < 1e-9, 0, s.mean - b.mean) AS difference
FROM layers s
JOIN layers b USING (station, date, parameter_name)
WHERE s.layer = 'S ' AND b.layer = 'B '
