"""Structured Streaming jobs that incrementally update output tables.

Each job takes a source and an output directory and returns a ``DataStreamWriter``. The caller sets
the trigger and starts it. A job restarted on the same directory resumes from its checkpoint.
"""
