"""Structured Streaming jobs over the ride topic and incoming trip files."""
