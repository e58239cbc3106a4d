"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with `doc_id` and `text` columns. Null text is treated as empty, empty input
produces empty output, and output columns overwrite input columns of the same name.
`README.md` in this folder describes the operators, and `queries` applies each to stored tables.
"""
