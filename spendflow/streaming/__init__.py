"""Structured Streaming jobs: file sources, durable sinks and run control."""
