"""Readers for input tables and raw files."""
