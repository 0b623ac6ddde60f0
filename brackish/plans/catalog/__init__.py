"""Data availability queries on the providers' station, series and parameter catalogues."""
