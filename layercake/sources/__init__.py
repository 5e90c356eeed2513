"""Sources and sinks: raw tables, delivered text files, warehouse storage, JDBC."""
