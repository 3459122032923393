"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and the names of its id and text columns and
reads no other column, so extra columns never clash with its own.  A null
text counts as an empty one unless an operator says otherwise.
"""
