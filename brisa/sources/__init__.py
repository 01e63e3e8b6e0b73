"""Sources and sinks: parquet tables, delimited text, workbooks and the listing feed."""
