"""Predefined query plans over a directory of Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Plans
that write output also take ``output_dir``, which defaults to a new path under the checkpoint
directory. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
