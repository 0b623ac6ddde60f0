"""Curate each provider's raw export into a single observation table."""
