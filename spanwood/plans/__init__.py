"""Reusable, scalable query patterns: lineage truncation, skew-safe joins and global ordering."""
