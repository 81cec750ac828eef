"""Structured Streaming jobs that update results incrementally as rows arrive."""
