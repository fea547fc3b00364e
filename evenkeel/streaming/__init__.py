"""Structured Streaming jobs that read change requests from a landing directory."""
