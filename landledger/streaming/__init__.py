"""Structured Streaming jobs that monitor scenario runs in progress."""
