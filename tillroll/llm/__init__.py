"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``) or pages, conversations and benchmark items; ``queries`` applies them
to a folder of tables.
"""
