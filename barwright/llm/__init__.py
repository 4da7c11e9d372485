"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns, and some also read ``lang`` and ``source``.
Operators that report on documents ignore all other columns, and those that return documents pass
them through unchanged, so input column names cannot collide with internal ones.
"""
