"""Readers and writers for typed tables, raw CSV text, job outputs and tables that support upserts."""
