"""Jobs that turn a text corpus into training data: filtering, deduplication, tokenising and packing.

Nothing else in the library imports this subpackage. Each module holds one
operator with a general interface; :mod:`trxlens.llm.jobs` applies them to a
folder of Parquet tables.
"""
