"""Team strength ratings, computed iteratively over the match graph."""
