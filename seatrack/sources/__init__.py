"""Readers and writers: delivered CSV feeds, map layers and stored tables."""
