"""Structured Streaming versions of the layers: raw rows arriving in files, in arrival order."""
