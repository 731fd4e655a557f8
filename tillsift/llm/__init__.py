"""Operators that turn a corpus of documents into training data for language models.

A document is a row with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- null or duplicate `doc_id` values and duplicate rows are processed like any others;
- empty input produces an empty result with the usual schema;
- an output column overwrites an input column of the same name. Other columns are never read.

Nothing else in the library imports this package.
"""
