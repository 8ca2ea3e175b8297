"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over a DataFrame;
``queries`` applies them to the tables of a folder.
"""
