"""Stored tables: versioned folders, appends through aliases, views and file layouts."""

__all__ = []
