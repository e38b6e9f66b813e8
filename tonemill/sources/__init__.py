"""Readers and writers for any file system accessible to Spark."""
