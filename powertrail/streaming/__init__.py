"""Structured Streaming versions of the sessions, rejects and enrichment jobs."""
