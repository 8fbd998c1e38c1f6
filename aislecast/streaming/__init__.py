"""Structured Streaming jobs that process the store report feed."""
