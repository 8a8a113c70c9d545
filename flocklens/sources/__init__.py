"""Readers and writers: tables, collections, stop lists and raw feed files."""
