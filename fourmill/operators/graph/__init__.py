"""Operators for directed graphs stored as edge tables with ``src`` and ``dst`` columns."""
