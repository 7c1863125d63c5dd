"""Structured Streaming jobs that keep stored tables current on race days."""
