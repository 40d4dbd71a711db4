"""Structured Streaming jobs that incrementally update tables as pages and fact rows arrive."""
