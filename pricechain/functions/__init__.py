"""Column-level helpers: labels, periods and numeric rules."""
