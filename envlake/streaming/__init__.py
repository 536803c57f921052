"""Incremental maintenance of silver tables from newly landed files (Structured Streaming)."""
