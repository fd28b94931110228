"""Structured Streaming jobs for rules that react to arriving rows."""
