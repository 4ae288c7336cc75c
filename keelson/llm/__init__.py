"""Operators that turn a corpus of web documents into training data for language models."""
