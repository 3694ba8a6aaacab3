"""Sources and sinks: Parquet tables, CSV extracts and the stored warehouse."""
