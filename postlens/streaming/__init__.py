"""Structured Streaming jobs that incrementally update tables as posts and profiles arrive."""
