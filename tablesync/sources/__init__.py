"""Readers for landed API payloads and remote extraction."""
