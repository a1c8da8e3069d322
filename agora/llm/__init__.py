"""Operators of a training-data pipeline: documents and web pages in, clean text and token files out."""
