"""Operators that turn crawled documents into training data for language models.

Nothing else in the library depends on this package. The package's ``README.md`` lists the
operators, and :mod:`tickbell.llm.queries` applies each of them to a folder of tables.
"""
