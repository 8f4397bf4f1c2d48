"""The typed match and offer tables, and the jobs that keep them up to date."""
