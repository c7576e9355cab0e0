"""Input log readers, and Parquet and CSV table storage."""
