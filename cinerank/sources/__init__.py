"""Readers for landed CSV lines and the versioned Parquet tables the jobs publish."""
