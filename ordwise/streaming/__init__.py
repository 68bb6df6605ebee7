"""Structured Streaming jobs over landing batches."""
