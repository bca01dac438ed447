"""Restartable Structured Streaming loads."""
