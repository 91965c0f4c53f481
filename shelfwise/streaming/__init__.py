"""Structured Streaming jobs over event and rating-submission streams."""
