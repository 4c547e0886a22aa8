"""Column-level helpers shared by all operators (text, dates, numbers, URLs, domain values)."""
