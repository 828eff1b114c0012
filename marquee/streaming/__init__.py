"""Continuous jobs over the stream of fetch responses (Structured Streaming)."""
