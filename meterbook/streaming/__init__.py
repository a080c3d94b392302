"""Structured Streaming jobs that incrementally update stored tables as usage and corrections arrive."""
