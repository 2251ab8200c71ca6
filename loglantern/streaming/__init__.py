"""Structured Streaming jobs. Each resumes from its checkpoint without loss or duplicates."""
