"""DuckDB SQL for the ring graph, the only generator that uses no randomness."""

RING_GRAPH = """
WITH vertices AS (SELECT row_number() OVER () - 1 AS src, count(*) OVER () AS n FROM points)
SELECT src, hop::INT AS hop, ((src - hop) % n + n) % n AS dst, 1::DOUBLE AS weight
FROM vertices, range(1, 11) AS t(hop)
"""
