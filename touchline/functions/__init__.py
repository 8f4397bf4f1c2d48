"""Column expressions for cell cleaning, JSON parsing and football scoring."""
