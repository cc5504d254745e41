"""Readers for the raw inputs: device log files, the weather feed and session lines."""
