-- Volunteer samples with missing cells as null, and their date and time read.
WITH cells AS (
    SELECT row_id, temp_qc, sal_qc, do_qc, ph_qc, time_qc,
           nullif(nullif(COLUMNS(['stn_id', 'samp_date', 'samp_time']), ''), 'NA'),
           nullif(nullif(nullif(COLUMNS(['temp_c', 'do_mgl', 'ph', 'sal_field', 'totdep_m']),
                                'nan'), 'inf'), '-inf')
    FROM buzzards_samples
)
SELECT *,
       list_has_any([temp_qc, sal_qc, do_qc, ph_qc], [2, 4, 6, 7, 8, 9]) AS flagged,
       try_strptime(regexp_extract(samp_date, '^ *(\d\d?/\d\d?/\d{4})(\D|$)', 1),
                    '%m/%d/%Y')::DATE AS date,
       try_cast(regexp_extract(samp_time, '^ *(\d\d?):(\d\d?)(?:\D|$)', ['h', 'm'])
                AS STRUCT(h INT, m INT)) AS clock,
       CASE WHEN (clock).m < 60 AND (clock).h * 60 + (clock).m <= 1440
            THEN (clock).h * 3600 + (clock).m * 60 END AS seconds,
       date + to_seconds(seconds) AS timestamp
FROM cells
