"""Exact distributed graph algorithms whose traversal depth is not known in advance."""
