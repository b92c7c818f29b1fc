"""Sources and sinks: Parquet tables, CSV files and CSV line tables."""
