"""Operators that prepare text corpora for training language models.

Each module holds one operator over tables of documents (``doc_id``, ``text``)
or pages, and a ``*_at`` function that applies it to a folder of tables.
"""
