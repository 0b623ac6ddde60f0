SELECT 'station_catalog' AS dataset, count(*) AS n_rows, 13 AS n_columns FROM station_catalog
UNION ALL SELECT 'station_markers', count(*), 5 FROM station_markers
UNION ALL SELECT 'facility_markers', count(*), 5 FROM facility_markers
UNION ALL SELECT 'marker_clusters', count(*), 8 FROM marker_clusters
UNION ALL SELECT 'timeseries_points', count(*), 7 FROM timeseries_points
UNION ALL SELECT 'top_station_series', count(*), 5 FROM top_station_series
UNION ALL SELECT 'area_mean_series', count(*), 6 FROM area_mean_series
UNION ALL SELECT 'provider_previews', count(*), 15 FROM provider_previews
