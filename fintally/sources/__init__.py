"""Readers: stored tables and landed payloads (sheets, pages, feeds, files)."""
