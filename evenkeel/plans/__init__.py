"""Run planning: mappings, their table definitions, and verification requests."""
