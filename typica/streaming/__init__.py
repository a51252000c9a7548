"""Structured Streaming jobs over the login event stream."""
