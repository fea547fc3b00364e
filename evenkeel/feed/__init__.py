"""Ingest captured change requests into shadow tables and audit the change feed."""
