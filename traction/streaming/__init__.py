"""Structured Streaming jobs: the rating topic and continuously landing posts."""
