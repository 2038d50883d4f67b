"""Structured Streaming jobs over log lines and social posts."""
