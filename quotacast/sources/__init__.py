"""Readers and writers: Parquet inputs, uploaded sheets, CSV reports, databases and stored tables."""
