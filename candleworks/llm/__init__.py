"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` column. Extra columns
may have any name: reports omit them, and filters pass them through unchanged. Unless documented
otherwise, null text is treated as an empty string, null or duplicate ``doc_id`` values are passed
through, and an empty input produces an empty result.
"""
