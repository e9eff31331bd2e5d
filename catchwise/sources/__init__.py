"""Sources and sinks: declared schemas, parquet and JDBC readers, stored tables."""
