"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. :mod:`cohortlab.llm.jobs` applies each operator
to the tables in a data directory.
"""
