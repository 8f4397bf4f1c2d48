"""Data quality audits for match and team name issues that would silently distort reports."""
