"""Operators that turn a raw text corpus into training data for language models.

Tokenizing, quality and toxicity models, rule ledgers, URL and license filters,
near-duplicate and repeated-passage removal, vector search and sequence packing. Every
operator takes and returns DataFrames; :mod:`vetload.llm.jobs` applies each of them to
the tables of a folder.
"""
