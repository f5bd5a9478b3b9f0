"""Operators that turn a corpus of documents, pages and conversations into training data."""
