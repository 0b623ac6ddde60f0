SELECT * EXCLUDE (row_id) FROM volunteer_observations_by_sample
