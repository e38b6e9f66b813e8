"""Streaming jobs that keep a table up to date regardless of arrival order, batch sizes or restarts."""
