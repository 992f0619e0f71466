"""Structured Streaming jobs over the trip delivery stream."""
