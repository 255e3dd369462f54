"""Readers and writers: graph folders, adjacency text and versioned tables."""
