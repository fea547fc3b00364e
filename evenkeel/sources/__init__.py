"""Readers and writers for landed requests, logs, versioned tables, JSON exports and SQL databases."""
