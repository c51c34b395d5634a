"""Prepare text corpora for language model training: filtering, deduplication, mixing and tokenisation.

The operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. They select the
columns they need, so other columns may have any name. Null text is treated as empty, texts are never
truncated, and empty input produces an empty result. ``queries`` applies the operators to a directory of tables.
"""
