"""Source-to-destination reconciliation: table, schema and row comparison, quality gates and repair."""
