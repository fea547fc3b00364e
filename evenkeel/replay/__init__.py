"""SQL script generation and ordering checks for replaying a captured feed directly into constrained tables."""
