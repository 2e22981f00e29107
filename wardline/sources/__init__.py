"""Reading and writing tables: Parquet layers, CSV extracts, JDBC and generators."""
