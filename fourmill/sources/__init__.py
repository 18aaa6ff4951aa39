"""Readers, writers and storage for intermediate and published data."""
