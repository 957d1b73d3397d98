"""Readers and writers for tables, text files, downloaded CSV and remote services."""
