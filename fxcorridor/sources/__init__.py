"""Sources and sinks: Parquet tables, CSV extract files, CSV reports."""
