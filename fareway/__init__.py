"""fareway: publish, ingest, load, clean and profile taxi trips with Spark.

Subpackages: `functions` (column expressions), `operators` (DataFrame
operators), `sources` (tables and the topic), `streaming` (the ingest stream and
the relational loader) and `plans` (runnable queries and jobs).
"""
