"""Column expressions: zone-free time arithmetic, exact rounding, calendar and punctuality labels."""
