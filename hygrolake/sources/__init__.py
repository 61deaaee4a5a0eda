"""Readers and writers: the stored tables, the bronze CSV and silver Parquet lake, job cursors."""
