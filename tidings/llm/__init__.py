"""Operators that prepare a text corpus for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""
