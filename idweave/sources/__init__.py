"""Readers and writers for link files, input tables, profile directories, keyed tables and scratch space."""
