"""Readers and writers of the filing tables."""
