"""Where graphs come from: Parquet tables, raw text exports and generators."""
