"""Structured Streaming over landed claim files."""
