"""Structured Streaming jobs that land dropped files exactly once."""
