"""Structured Streaming jobs for session data."""
