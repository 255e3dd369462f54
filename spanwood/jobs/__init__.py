"""Batch jobs that validate their input, run operators and publish output folders."""
