"""Structured Streaming jobs over the movement feed and the sales upload folder."""
