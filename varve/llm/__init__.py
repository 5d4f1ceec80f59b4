"""Operators that prepare a text corpus for training language models.

Spark handles partitioning, joins and aggregation; within a task, NumPy and Arrow process blocks of a few megabytes.
Documents are rows with ``doc_id`` and ``text``. Per-text operators are column functions. The other operators
select only the columns they need, so extra input columns never collide with output columns.
"""
