"""Readers and writers: input tables, raw trade files, streams and stored results."""
