"""Generic DataFrame operators that tolerate key skew and contain no football-specific logic."""
