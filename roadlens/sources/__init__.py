"""Readers and writers for the position feed: tables, wire lines, change events."""
