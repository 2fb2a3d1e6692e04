"""Readers and writers for tables, CSV folders and persisted results."""
