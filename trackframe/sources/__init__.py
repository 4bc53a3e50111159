"""Readers and writers for the catalogue's tables, files and sinks."""
