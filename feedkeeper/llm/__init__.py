"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``). ``jobs`` has a ready-made job for each, taking a session
and the folder that holds the tables.
"""
