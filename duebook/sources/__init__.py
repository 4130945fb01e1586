"""Data sources and sinks: extracts, stored tables and scratch storage."""
