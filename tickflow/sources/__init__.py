"""Readers and writers of the tick model's tables and streams."""
