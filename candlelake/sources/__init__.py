"""Readers and writers of stored tables and landed feed files."""
