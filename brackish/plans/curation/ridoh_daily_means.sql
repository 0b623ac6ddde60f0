SELECT ww_id AS stn_id, date, code AS parameter_code,
       count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_value
FROM typed_ridoh_results
WHERE accepted
GROUP BY ALL
