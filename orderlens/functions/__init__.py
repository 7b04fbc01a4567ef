"""Column expressions: money measures, exact rounding, calendar helpers and labels."""
