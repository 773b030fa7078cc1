"""Structured Streaming jobs that keep tables current micro-batch by micro-batch."""
