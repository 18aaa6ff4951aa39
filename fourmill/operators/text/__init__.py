"""Keyword extraction, counts, similarity and models for tagged texts."""
