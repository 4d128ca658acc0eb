"""Structured Streaming jobs that keep tables current as raw rows arrive."""
