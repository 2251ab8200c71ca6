"""Batch jobs that read a source, apply operators and save their results."""
