"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns). ``queries`` applies them with production
parameters to a folder of tables. Nothing else in the library imports this
subpackage.
"""
