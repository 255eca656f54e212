"""Readers and writers of the landing and of the load tables."""
