"""Readers and writers for tables, landed files, the store and single-file exports."""
