"""Readers and writers for input tables, vendor files, the lake and the catalog."""
