"""Operators that turn a large document corpus into training data for language models.

Most take a DataFrame with ``doc_id`` (bigint) and ``text``, and all ignore extra columns. Operators
that compare documents follow the semantics of ``corpus.deduplicate_by_id``: rows with a null id are
dropped, and the rest are deduplicated by id.
"""
