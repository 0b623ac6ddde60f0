-- The row in force for each gauge, day, parameter and statistic.
WITH cells AS (
    SELECT * REPLACE (CASE WHEN isfinite(daily_value) THEN daily_value END AS daily_value,
                      nullif(nullif(approval_cd, ''), 'NA') AS approval_cd)
    FROM nwis_daily
)
SELECT * FROM cells
QUALIFY row_number() OVER (
    PARTITION BY site_no, value_date, parm_cd, stat_cd
    ORDER BY retrieved_at DESC, approval_cd NULLS LAST, daily_value DESC NULLS LAST
) = 1
