"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames with its own general
interface; ``queries`` applies them to the corpus tables of a folder.  The
rest of the library does not depend on this subpackage.
"""
