"""Sponsorship returns and team selection."""
