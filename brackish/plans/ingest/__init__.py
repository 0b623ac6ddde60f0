"""Ingest files from the landing area, which is either a directory or a table of file contents."""
