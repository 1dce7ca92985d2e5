"""Readers and writers for the topic, the raw lake, the stores and serving tables."""
