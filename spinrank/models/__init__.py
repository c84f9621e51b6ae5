"""Recommender models: fitting, scoring, saving and loading."""
