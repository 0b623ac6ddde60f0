"""Datasets for the report's map, plots and previews. This package does no rendering."""
