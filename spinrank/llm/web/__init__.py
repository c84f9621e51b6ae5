"""WARC archive I/O and HTML text extraction."""
