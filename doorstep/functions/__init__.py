"""Column expressions for timestamps, text, rounding, CSV parsing and the planning formulas."""
