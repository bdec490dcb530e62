"""Seeded generators for large synthetic tables.

Every value depends only on the seed and the row id, so the output is independent of partitioning
and a retried task produces the same rows.
"""
