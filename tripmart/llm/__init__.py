"""Training corpus preparation: filtering, deduplication, scans, mixing and token shards.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, extra columns are ignored regardless of name, and empty
input produces an empty result. Intermediate tables are written to ``spark.checkpoint.dir``.
"""
