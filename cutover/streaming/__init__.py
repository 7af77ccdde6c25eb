"""Structured Streaming jobs over the migration's upload log."""
