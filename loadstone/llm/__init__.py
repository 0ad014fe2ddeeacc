"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators preserve
their input columns, and an added column overwrites any input column with the same name.
"""
