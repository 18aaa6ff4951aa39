"""Operators for tall dense matrices stored as ``row_id``, ``matrix_name`` and a ``vals`` array."""
