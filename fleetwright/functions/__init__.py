"""Column expressions: exact arithmetic, calendar months, text conversion and cost rules."""
