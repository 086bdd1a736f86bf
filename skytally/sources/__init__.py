"""Readers and writers for tables, text formats, shared directories and upsert tables."""
