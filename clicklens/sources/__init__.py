"""Readers: files, catalog tables and message topics."""
