"""Structured Streaming forms of the feed jobs and the control gate."""
