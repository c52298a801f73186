"""Readers and writers for landed match documents, schedule feeds and info files."""
