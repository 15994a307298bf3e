"""Column expressions shared by the operators: amount parsing, rounding, dates."""
