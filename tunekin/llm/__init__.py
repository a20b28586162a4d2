"""Operators that turn a corpus of documents into training data for language models.

They build on the library's checkpointing and skew-handling utilities. Nothing outside this package imports it.
"""
