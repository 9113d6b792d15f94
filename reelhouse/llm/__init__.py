"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, pages or benchmark
items; ``jobs`` applies them to a folder of exported tables.
"""
