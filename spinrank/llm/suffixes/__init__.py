"""Exact substring deduplication using a distributed suffix array."""
