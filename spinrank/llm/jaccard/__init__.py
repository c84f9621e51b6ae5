"""Exact Jaccard similarity join on word shingles, implemented as a metric-space join."""
