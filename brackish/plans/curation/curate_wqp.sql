SELECT * EXCLUDE (source_file) FROM portal_observations_by_file
