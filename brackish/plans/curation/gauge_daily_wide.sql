SELECT site_no, value_date,
       max(daily_value) FILTER (parm_cd = '00010' AND stat_cd = '00001') AS x_00010_00001,
       max(daily_value) FILTER (parm_cd = '00010' AND stat_cd = '00002') AS x_00010_00002,
       max(daily_value) FILTER (parm_cd = '00010' AND stat_cd = '00003') AS x_00010_00003,
       max(daily_value) FILTER (parm_cd = '00300' AND stat_cd = '00001') AS x_00300_00001,
       max(daily_value) FILTER (parm_cd = '00300' AND stat_cd = '00002') AS x_00300_00002,
       max(daily_value) FILTER (parm_cd = '00300' AND stat_cd = '00003') AS x_00300_00003,
       max(daily_value) FILTER (parm_cd = '00400' AND stat_cd = '00001') AS x_00400_00001,
       max(daily_value) FILTER (parm_cd = '00400' AND stat_cd = '00002') AS x_00400_00002,
       max(daily_value) FILTER (parm_cd = '00400' AND stat_cd = '00003') AS x_00400_00003,
       max(daily_value) FILTER (parm_cd = '00480' AND stat_cd = '00001') AS x_00480_00001,
       max(daily_value) FILTER (parm_cd = '00480' AND stat_cd = '00002') AS x_00480_00002,
       max(daily_value) FILTER (parm_cd = '00480' AND stat_cd = '00003') AS x_00480_00003
FROM current_gauge_values
WHERE value_date BETWEEN DATE '1992-01-01' AND DATE '2020-01-01'
  AND parm_cd IN ('00010', '00300', '00400', '00480')
  AND stat_cd IN ('00001', '00002', '00003')
GROUP BY ALL
