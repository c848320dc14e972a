"""Structured Streaming versions of the cleaning, profiling and offense-count jobs."""
