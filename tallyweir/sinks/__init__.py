"""Sinks: partitioned text files, batch logs, versioned tables and validated loads."""
