SELECT CASE grouping(coalition, year) WHEN 0 THEN 'year' WHEN 1 THEN 'provider' ELSE 'all' END
           AS level,
       coalition, year, count(*) AS n_rows,
       count(DISTINCT (coalition, stn_id)) FILTER (stn_id IS NOT NULL) AS n_stations,
       count("TEMP") AS n_temp, count("DO") AS n_do, count("PH") AS n_ph, count("SAL") AS n_sal,
       count(*) FILTER (list_count(["TEMP", "DO", "PH", "SAL"]) = 4) AS n_complete
FROM (SELECT *, year(date)::INT AS year FROM typed_archive)
GROUP BY ROLLUP (coalition, year)
