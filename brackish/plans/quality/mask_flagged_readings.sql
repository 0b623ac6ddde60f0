SELECT row_id, stn_id, date,
       if(time_qc IN (2, 4, 6, 7, 8, 9), NULL, timestamp) AS timestamp,
       if(temp_qc IN (2, 4, 6, 7, 8, 9), NULL, temp_c) AS "TEMP",
       if(do_qc IN (2, 4, 6, 7, 8, 9), NULL, do_mgl) AS "DO",
       if(ph_qc IN (2, 4, 6, 7, 8, 9), NULL, ph) AS "PH",
       if(sal_qc IN (2, 4, 6, 7, 8, 9), NULL, sal_field) AS "SAL",
       len([code FOR code IN [temp_qc, do_qc, ph_qc, sal_qc] IF code IN (2, 4, 6, 7, 8, 9)])::INT
           AS n_flagged
FROM typed_buzzards_samples
WHERE stn_id IS NOT NULL
