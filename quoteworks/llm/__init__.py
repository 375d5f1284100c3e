"""Operators that prepare text corpora for language-model training.

Filters (``fertility``, ``toxicity``, ``url_rules``), repeats (``line_runs``,
``byte_repeats``, ``similar_texts``), ``mixing`` of sources, ``bpe`` and
``chat`` encoding and ``vector_search``.  Each takes and returns DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
