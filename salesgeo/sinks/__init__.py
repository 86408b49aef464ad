"""Report sinks (JDBC)."""
