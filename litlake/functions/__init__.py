"""Column-level functions: code tables, lookups, flags and rounding."""
