"""Models of match outcomes, goals, prices and playing styles, trained on historical data."""
