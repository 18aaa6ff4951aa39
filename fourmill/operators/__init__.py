"""Reusable DataFrame transformations.

The top-level modules are general-purpose: ranking, skew handling, sorted lists, co-occurrence and
voting. The ``text``, ``graph``, ``vectors`` and ``matrix`` packages build on them.
"""
