"""Operators that turn a crawled text corpus into language-model training data.

Each module holds one operator over plain DataFrames; ``queries`` applies them to
a folder of tables.  Nothing else in the library imports this subpackage.
"""
