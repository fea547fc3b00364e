"""Reconciliation of destination tables with their shadow tables, without violating constraints."""
