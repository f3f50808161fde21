"""Batch and incremental table pipelines written as plain functions over Spark DataFrames.

Subpackages:

- ``functions``: column expressions (text cleaning, integer parsing, quality flags, filters).
- ``sources``: readers for tables, files, databases and a paged HTTP API.
- ``operators``: relational building blocks (deduplication, null-safe joins, change capture,
  versions and bookmarks, data-contract checks, table upkeep).
- ``sinks``: table writers, a key-value loader and the error log.
- ``plans``: whole jobs composed from the above.
- ``streaming``: Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
