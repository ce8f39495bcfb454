"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only the
columns it references, so extra columns never cause name conflicts. Empty input produces an empty
result. Nothing else in the library depends on this package.
"""
