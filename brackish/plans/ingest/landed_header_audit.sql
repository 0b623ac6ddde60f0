SELECT array_to_string(names, ',') AS header, count(*) AS n_files, min(file_name) AS first_file,
       coalesce(array_to_string(list_filter(
           ['MonitoringLocationIdentifier', 'CharacteristicName', 'ActivityStartDate',
            'ActivityStartTime_Time', 'ResultMeasureValue', 'ResultMeasure_MeasureUnitCode'],
           lambda needed: names IS NULL OR NOT list_contains(names, needed)), ','), '') AS absent
FROM landed_files
LEFT JOIN landed_csv_headers USING (file_name)
WHERE contains(split_part(file_name, '/', -1), 'WQP')
GROUP BY names
