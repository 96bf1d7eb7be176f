"""Readers and writers: landed tables, CSV dialects, catalog and JDBC sources, remote CSV, table sinks."""
