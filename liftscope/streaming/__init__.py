"""Structured Streaming jobs for requests that arrive as files."""
