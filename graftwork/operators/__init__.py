"""Backport rules implemented as DataFrame transformations."""
