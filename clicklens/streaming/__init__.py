"""Structured Streaming helpers shared by the stream jobs."""
