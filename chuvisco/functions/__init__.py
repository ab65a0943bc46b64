"""Column-level helpers: exact decimal rounding, site labels, request text."""
