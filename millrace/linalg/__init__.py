"""Distributed linear algebra on tables of rows, blocks and entries."""
