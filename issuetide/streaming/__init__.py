"""Structured Streaming jobs: landing, current issues, counts and monitors."""
