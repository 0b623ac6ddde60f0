SELECT row_id, stn_id, location AS series, timestamp AS ts, "DO" AS value,
       make_date(year(timestamp), if(month(timestamp) >= 7, 7, 1), 1) AS half_year,
       strftime(half_year, '%d/%m/%Y') AS label
FROM typed_archive
WHERE "DO" IS NOT NULL AND timestamp BETWEEN TIMESTAMP '1992-01-02' AND TIMESTAMP '2020-01-02'
