"""Analysis jobs on the curated data: seasonality, trends, stress, proximity and models."""
