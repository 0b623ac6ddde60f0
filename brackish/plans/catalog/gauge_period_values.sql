SELECT * FROM gauge_daily_wide WHERE site_no IN (SELECT site_no FROM available_gauges)
