SELECT parameter_cd, nullif(nullif(parameter_nm, ''), 'NA') AS parameter_nm,
       (SELECT count(*) FROM nwis_daily WHERE parm_cd = d.parameter_cd) AS n_gauge_rows,
       (SELECT count(*) FROM wqp_results r WHERE r.parameter_cd = d.parameter_cd) AS n_portal_rows
FROM parameter_dictionary d
WHERE parameter_cd IN ('00003', '00010', '00300', '00400', '00480', '90860')
