"""Readers and writers for the rating service's tables."""
