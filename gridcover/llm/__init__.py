"""Operators that prepare text corpora for training language models, and vectors for retrieval.

Each module holds one operator on plain DataFrames; :mod:`gridcover.llm.queries` applies them to
whole tables. Nothing outside this subpackage imports it.
"""
