"""Column expressions shared by the operators: grid, calendar, measures, keys and dates."""
