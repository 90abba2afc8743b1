"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read only the ``doc_id`` and ``text`` columns, so additional
columns may have any name. Null text is treated as empty, rows with a null id are ignored, and rows
that share an id are treated as duplicates of the same document.
Empty input produces empty output.
"""
