"""Exact and approximate search for each user's top-k tracks in a factor model."""
