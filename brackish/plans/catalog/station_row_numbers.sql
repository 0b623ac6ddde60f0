SELECT row_id, stn_id,
       row_number() OVER (PARTITION BY stn_id ORDER BY row_id) AS row_no,
       count(*) OVER (PARTITION BY stn_id) AS station_rows,
       max(timestamp) OVER (PARTITION BY stn_id) AS latest_ts
FROM typed_wqp_results
