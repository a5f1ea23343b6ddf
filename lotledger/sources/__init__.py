"""Readers and writers for input tables, zip archives, record files, CSV and the warehouse."""
