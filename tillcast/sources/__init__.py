"""Readers and writers for input tables, warehouse output tables, CSV exports and SQL databases."""
