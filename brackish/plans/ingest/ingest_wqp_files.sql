WITH named AS (
    SELECT file_name, record_no,
           fields[list_position(names, 'MonitoringLocationIdentifier')] AS station,
           fields[list_position(names, 'CharacteristicName')] AS name,
           fields[list_position(names, 'ResultMeasureValue')] AS number,
           fields[list_position(names, 'ResultMeasure_MeasureUnitCode')] AS unit_code,
           try_strptime(regexp_extract(fields[list_position(names, 'ActivityStartDate')],
                                       '^ *(\d{4}-\d\d?-\d\d?)(\D|$)', 1),
                        '%Y-%m-%d')::DATE AS date,
           try_cast(regexp_extract(fields[list_position(names, 'ActivityStartTime_Time')],
                                   '^ *(\d\d?):(\d\d?):(\d\d?)(?:\D|$)', ['h', 'm', 's'])
                    AS STRUCT(h INT, m INT, s INT)) AS clock,
           (clock).h * 3600 + (clock).m * 60 + (clock).s AS seconds
    FROM landed_csv_fields
    JOIN landed_csv_headers USING (file_name)
    WHERE record_no > 0
)
SELECT file_name, record_no,
       nullif(nullif(station, ''), 'NA') AS stn_id,
       nullif(nullif(name, ''), 'NA') AS characteristic,
       date,
       CASE WHEN (clock).m < 60 AND (clock).s < 60 AND seconds <= 86400
            THEN date + to_seconds(seconds) END AS timestamp,
       CASE WHEN regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(number AS DOUBLE))
            THEN try_cast(number AS DOUBLE) END AS value,
       nullif(nullif(unit_code, ''), 'NA') AS unit
FROM named
