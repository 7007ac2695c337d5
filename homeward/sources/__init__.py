"""Readers and writers for input tables, CSV, JSON, relational databases and the warehouse."""
