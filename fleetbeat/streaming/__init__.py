"""Structured Streaming versions of the landing-folder jobs."""
