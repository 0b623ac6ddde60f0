WITH parts AS (
    SELECT row_id, seconds, date AS strict_date,
           regexp_extract(date_of_sample,
                          '^ *(\d\d?)[^A-Za-z0-9]+(\d\d?)[^A-Za-z0-9]+(\d{4}|\d\d)(?:\D|$)',
                          ['m', 'd', 'y']) AS part,
           CASE WHEN len((part).y) = 4 THEN ''
                WHEN (part).y <= '68' THEN '20'
                ELSE '19' END AS century
    FROM typed_ridoh_results
)
SELECT row_id,
       try_strptime(concat_ws('-', century || (part).y, (part).m, (part).d), '%Y-%m-%d')::DATE
           AS date,
       date IS NOT NULL AND strict_date IS NULL AS recovered,
       seconds::BIGINT AS seconds
FROM parts
