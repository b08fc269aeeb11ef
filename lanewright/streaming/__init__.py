"""Structured Streaming jobs that keep parts of the plan up to date between daily runs."""
