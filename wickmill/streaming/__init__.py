"""Structured Streaming jobs over the live feed and the write log."""
