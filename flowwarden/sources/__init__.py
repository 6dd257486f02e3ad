"""Readers and writers for tables, capture and CSV directories, stored schemas and the alert table."""
