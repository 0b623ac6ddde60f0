WITH mentions AS (
    SELECT site_no, parm_cd, true AS listed, begin_date, end_date, NULL::DATE AS day
    FROM nwis_catalog
    WHERE data_type_cd = 'dv' AND parm_cd NOT IN ('', 'NA')
    UNION ALL
    SELECT site_no, parm_cd, false, NULL, NULL, if(daily_value IS NULL, NULL, value_date)
    FROM current_gauge_values
)
SELECT site_no, parm_cd,
       CASE WHEN bool_and(listed) THEN 'undelivered'
            WHEN bool_or(listed) THEN 'ok'
            ELSE 'unlisted' END
           AS status,
       min(begin_date) AS listed_begin, max(end_date) AS listed_end,
       count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day
FROM mentions
GROUP BY site_no, parm_cd
