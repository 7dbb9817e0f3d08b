"""Structured Streaming jobs: standing loads, change consumers and running aggregates."""
