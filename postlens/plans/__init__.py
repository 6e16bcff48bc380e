"""Batch jobs that compose operators to read and overwrite stored tables."""
