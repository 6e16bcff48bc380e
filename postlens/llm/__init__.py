"""Operators that prepare a document corpus for language model training.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Operators that return
documents pass through all other columns, overwriting any that share a name with an output column.
The rest of the library does not depend on this package.
"""
