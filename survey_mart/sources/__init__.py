"""Sources and sinks: landed submissions, raw feed pages, Parquet tables, JDBC."""
