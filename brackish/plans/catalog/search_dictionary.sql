WITH tried AS (
    SELECT unnest(['oxygen', 'temperature|salinity', '']) AS pattern, * FROM parameter_dictionary
)
SELECT *, (SELECT count(DISTINCT site_no) FROM nwis_catalog WHERE parm_cd = parameter_cd) AS n_sites
FROM tried
WHERE parameter_nm NOT IN ('', 'NA')
  AND regexp_matches(
      translate(parameter_nm, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), pattern)
