WITH stations AS (
    SELECT stn_id, count(*) AS n,
           first({'location': location, 'lat': lat, 'long': long, 'coalition': coalition}
                 ORDER BY list_position(['WQP', 'eyesonthebay', 'buzzards', 'ridoh'], coalition),
                          timestamp NULLS LAST, location NULLS LAST,
                          lat NULLS LAST, long NULLS LAST)
               AS shown,
           [list("TEMP"), list("DO"), list("PH"), list("SAL")] AS readings,
           if(count(date) = count(*), min(date), NULL) AS begin_date,
           if(count(date) = count(*), max(date), NULL) AS end_date
    FROM combined_observations
    GROUP BY stn_id
    HAVING count(*) > 1
), rounded AS (
    -- A quotient of whole numbers is exact where it is a tie, so round_even can be trusted here.
    SELECT *, [round_even(list_sum([round(v * 1e6) FOR v IN r]) / (list_count(r) * 1e4), 0) / 100
               FOR r IN readings] AS means
    FROM stations
)
SELECT stn_id, shown.location, means[1] AS avg_temp, means[2] AS avg_do, means[3] AS avg_ph,
       means[4] AS avg_sal, NULL::DOUBLE AS depth, shown.lat, shown.long, shown.coalition,
       begin_date, end_date, n
FROM rounded
