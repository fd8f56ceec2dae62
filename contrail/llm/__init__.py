"""Preparing a text corpus for language-model training.

Each module holds one operator over tables of documents or vectors; ``jobs``
applies them to the stored tables.  Operators take the names of the columns
they read, so a table may hold any others beside them.
"""
