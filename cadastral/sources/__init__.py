"""Sources and sinks: landing folders, ZIP archives, delimited extracts,
versioned tables and JDBC."""
