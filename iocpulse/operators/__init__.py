"""Table-level steps of the indicator-trend jobs, each a DataFrame function."""
