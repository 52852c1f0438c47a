"""Structured Streaming jobs: late restatements and incrementally arriving files."""
