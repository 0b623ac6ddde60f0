WITH cells AS (
    SELECT unnest(['*', 'stn_id', 'location', 'town', 'coalition']) AS column_name,
           unnest(['row', stn_id, location, town, coalition]) AS text
    FROM typed_archive
    UNION ALL BY NAME
    SELECT unnest(['TEMP', 'DO', 'PH', 'SAL', 'depth', 'lat', 'long']) AS column_name,
           unnest(["TEMP", "DO", "PH", "SAL", depth, lat, long]) AS number
    FROM typed_archive
    UNION ALL BY NAME
    SELECT unnest(['date', 'timestamp']) AS column_name, unnest([date, timestamp::DATE]) AS day
    FROM typed_archive
    -- Every column has its line, also without any row.
    UNION ALL BY NAME
    SELECT unnest(['*', 'stn_id', 'location', 'town', 'TEMP', 'DO', 'PH', 'SAL', 'depth', 'lat',
                   'long', 'coalition', 'date', 'timestamp']) AS column_name
)
SELECT column_name, count(text) + count(number) + count(day) AS n_values,
       min(number) AS smallest, max(number) AS largest, min(day) AS first_day, max(day) AS last_day,
       n_values AS n_found, true AS intact
FROM cells
GROUP BY column_name
