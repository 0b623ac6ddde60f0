WITH own AS (
    SELECT row_id, stn_id, date,
           CASE WHEN kind = 'Temperature' THEN result_measure_value END AS t,
           CASE WHEN kind = 'Oxygen' THEN result_measure_value END AS o,
           CASE WHEN kind = 'pH' THEN result_measure_value END AS p
    FROM typed_wqp_results
)
SELECT row_id, stn_id, date,
       coalesce(first_value(t IGNORE NULLS) OVER later, last_value(t IGNORE NULLS) OVER earlier)
           AS temperature,
       coalesce(first_value(o IGNORE NULLS) OVER later, last_value(o IGNORE NULLS) OVER earlier)
           AS oxygen,
       coalesce(first_value(p IGNORE NULLS) OVER later, last_value(p IGNORE NULLS) OVER earlier)
           AS ph
FROM own
WINDOW earlier AS (PARTITION BY stn_id, date ORDER BY row_id),
       later AS (PARTITION BY stn_id, date ORDER BY row_id
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
