"""Structured Streaming jobs: corrections feed and student files."""
