"""Structured Streaming jobs that keep ledgers and monitors up to date."""
