"""Structured Streaming jobs. Each provides a ``start_*`` function and a reader for its output."""
