"""Structured Streaming jobs: scoring the topic, running counts, live monitor."""
