"""Input sources: Parquet tables, log file directories and message topics."""
