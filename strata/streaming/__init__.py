"""Incremental ingestion of arriving files and continuously maintained gold measures."""
