"""Readers, writers and catalog helpers: typed scans of the raw tables and of delimited text."""
