"""Readers and writers for input tables, topics, result tables and scratch space."""
