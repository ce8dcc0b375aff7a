"""Readers for tables, saved response pages and directory trees of stored objects."""
