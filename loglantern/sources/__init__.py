"""Readers and writers for tables, stored objects, the log topic and the storage zones."""
