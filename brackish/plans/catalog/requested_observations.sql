-- The archive rows that each distinct request asks for.
SELECT first_day, last_day, a.*
FROM (SELECT DISTINCT stn_id, first_day, last_day FROM station_requests) r
JOIN typed_archive a ON a.stn_id = r.stn_id AND a.date BETWEEN first_day AND last_day
