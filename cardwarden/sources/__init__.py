"""Readers for landed files, the operational database and Parquet datasets."""
