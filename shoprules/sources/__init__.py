"""Typed reads and writes of shop tables."""
