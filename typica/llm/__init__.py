"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames; ``jobs`` applies them to whole tables in a folder.
Nothing else in the library imports this package.
"""
