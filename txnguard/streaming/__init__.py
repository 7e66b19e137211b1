"""Structured Streaming jobs: request validation, scoring and reply parsing."""
