"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenisation.

The operators take and return DataFrames, and ``queries`` applies each of them to a data directory.
Nothing else in the library depends on this package. See this package's ``README.md`` for a guide.

In this package, a *word* is a sequence of characters other than ASCII whitespace. Operators that
add columns preserve all rows and existing columns, except that a new column overwrites an existing
one of the same name.
"""
