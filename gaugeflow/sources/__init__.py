"""Readers and writers for tables, files, message feeds and databases."""
