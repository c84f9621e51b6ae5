"""Structured Streaming jobs that incrementally update stored tables as play updates arrive."""
