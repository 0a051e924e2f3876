"""Structured Streaming jobs and incremental maintenance of lake tables."""
