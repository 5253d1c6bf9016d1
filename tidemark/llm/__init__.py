"""Operators that prepare text corpora for language-model training:
de-duplication of documents, lines and passages, quality and address rules,
personal data, benchmark leaks, chat formatting and sequence packing.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to
the tables of a data folder.
"""
