"""Operators that prepare a text corpus for model training.

Each module holds one operator with its own general interface; ``queries`` applies them
to the corpus tables.
"""
