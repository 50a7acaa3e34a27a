"""Structured Streaming jobs that incrementally process files from landing directories."""
