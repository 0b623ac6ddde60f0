WITH qc_codes AS (
    SELECT unnest(['2', '4', '6', '7', '8', '9']) AS code, 'exclude' AS action
    UNION ALL SELECT unnest(['1', '3', '10', '11', '12']), 'include'
), entries AS (
    SELECT unnest(['temp_qc', 'sal_qc', 'do_qc', 'ph_qc', 'time_qc']) AS flag_column,
           code, action, 0 AS cells
    FROM qc_codes
    UNION ALL SELECT 'qualifier_code', unnest(['N', 'U', 'I', 'V']), 'exclude', 0
    UNION ALL SELECT 'qualifier_code', 'Z', 'include', 0
    UNION ALL SELECT unnest(['temp_qc', 'sal_qc', 'do_qc', 'ph_qc', 'time_qc']),
                     unnest([temp_qc, sal_qc, do_qc, ph_qc, time_qc])::VARCHAR, NULL, 1
              FROM buzzards_samples
    UNION ALL SELECT 'qualifier_code', qualifier_code, NULL, 1 FROM typed_ridoh_results
)
SELECT flag_column, code,
       coalesce(max(action), if(code IS NULL, 'unflagged', 'unlisted')) AS action,
       sum(cells)::BIGINT AS n
FROM entries
GROUP BY flag_column, code
