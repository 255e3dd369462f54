"""Structured Streaming jobs that incrementally update stored graphs, labels and forests."""
