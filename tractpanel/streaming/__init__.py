"""Structured Streaming jobs that keep the latest cells and the panel current."""
