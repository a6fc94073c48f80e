"""Structured Streaming jobs: continuous landing and staging of tracker events."""
