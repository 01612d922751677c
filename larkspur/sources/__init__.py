"""Readers: typed tables and raw text parsers."""
