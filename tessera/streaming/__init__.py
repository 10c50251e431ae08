"""Structured Streaming jobs over page hits."""
