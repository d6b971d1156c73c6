"""Readers and writers for tables, databases, dumps and OSM files."""
