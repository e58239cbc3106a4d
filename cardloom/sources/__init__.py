"""Readers and writers for tables, CSV and JSON files, relational databases and scratch storage."""
