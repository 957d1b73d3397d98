"""Operators that turn a table of documents into training data for language models.

They take DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise: null text is treated as empty, text is never truncated, empty input produces empty
output, other columns are passed through, and an output column overwrites an input column of the
same name.
"""
