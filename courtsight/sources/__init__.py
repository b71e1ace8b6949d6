"""Schema definitions, Parquet and CSV readers, and job output tables."""
