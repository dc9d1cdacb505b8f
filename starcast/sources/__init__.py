"""Readers and writers for the site's tables and files."""
