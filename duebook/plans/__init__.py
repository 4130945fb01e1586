"""Batch jobs that maintain a warehouse. Each is safe to interrupt at any point and rerun."""
