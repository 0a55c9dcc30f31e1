"""Storage layer for results: Parquet and JSON folders on any file system that Spark supports."""
