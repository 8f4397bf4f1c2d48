"""League standings, rankings, records and form."""
