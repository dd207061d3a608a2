"""Structured Streaming jobs that process the feeds between period closes."""
