"""Readers and writers for files and databases."""
