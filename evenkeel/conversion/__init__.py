"""Target column type resolution and table type conversion."""
