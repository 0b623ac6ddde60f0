SELECT * FROM station_summary
UNION ALL SELECT * FROM hand_listed_sites
