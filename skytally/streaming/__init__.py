"""Structured Streaming jobs. Each takes a streaming DataFrame and returns a running, restartable query."""
