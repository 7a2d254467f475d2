"""Structured Streaming jobs that keep results current as purchase rows land."""
