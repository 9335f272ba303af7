"""Incremental jobs over records that arrive as a stream."""
