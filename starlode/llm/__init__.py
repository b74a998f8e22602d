"""Corpus preparation for language-model training: filtering, deduplication, mixing, packing and storage.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- Ids may be null or duplicated. Each operator documents how it orders and counts such rows.
- An empty input produces an empty result with the usual schema.
- Additional columns may have any name. An output column overwrites an input column of the same name.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor failures.
"""
