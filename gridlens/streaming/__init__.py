"""Structured Streaming jobs that keep landed readings and their summaries current."""
