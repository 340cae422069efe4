"""Data sources and sinks: databases, raw files, stored tables and the SQL catalog."""
