"""Batch jobs that keep stored tables up to date. Dates and paths are always passed as arguments."""
