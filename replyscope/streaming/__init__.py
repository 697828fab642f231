"""Structured Streaming jobs: scoring arriving posts and deciding per batch."""
