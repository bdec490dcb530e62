"""Exact top-k maximum inner product search between two tables of ``(id, vector)``.

Candidates are split into blocks by descending norm. The first block, whose size is bounded, is
broadcast and gives each query a score threshold. A dot product is at most the product of the two
norms, so a query then searches only those remaining blocks whose largest norm could still meet
that threshold (the length bound of Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import dot
from millrace.linalg.batches import as_lists, as_matrix
from millrace.operators.joins import many_to_many_join
from millrace.operators.ordering import top_k_per_group, with_global_row_number
from millrace.options import require_positive
from millrace.session import create_small_dataframe
from millrace.storage.scratch import checkpoint

# Values per candidate block (4 MB). A score matrix holds at most twice as many.
BLOCK_VALUES = 1 << 19
_MAX_SCORES = 1 << 20
_PROBE_ROWS = 256
_ROUNDING_TOLERANCE = 1e-12

_RESULT_SCHEMA = "query_id bigint, place int, match_id bigint, score double"
_MATCHES_SCHEMA = "query_id bigint, match_id array<bigint>, score array<double>"


class _CandidateBlock(NamedTuple):
    """Candidates sorted by descending L2 norm (``lengths``)."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray


def _build_candidate_block(candidates: pa.Table) -> _CandidateBlock:
    vectors = as_matrix(candidates["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms)
    return _CandidateBlock(
        candidates["id"].to_numpy()[order], vectors[order], norms[order]
    )


def _count_viable_candidates(
    queries: np.ndarray, thresholds: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Count the ``norms`` (sorted descending) that are large enough to meet each query's threshold."""
    query_norms = np.linalg.norm(queries, axis=1)
    min_norms = (
        thresholds
        * (1 - _ROUNDING_TOLERANCE)
        / np.where(query_norms > 0, query_norms, 1)
    )
    return np.searchsorted(-norms, -min_norms, side="right")


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, axis=1)[:, -k]


def _best_matches(
    queries: np.ndarray, block: _CandidateBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k ids and scores in one block, by descending score and then ascending id."""
    ids, vectors, norms = block
    k = min(k, len(ids))
    n_probe = max(k, _PROBE_ROWS)
    best_ids, best_scores = [], []
    for batch in np.array_split(
        queries, math.ceil(len(queries) * len(ids) / _MAX_SCORES)
    ):
        # The norm bound also prunes within a block, using a threshold from its largest-norm vectors.
        n_viable = _count_viable_candidates(
            batch, _kth_largest(batch @ vectors[:n_probe].T, k), norms
        ).max()
        approx_scores = batch @ vectors[: max(n_viable, n_probe)].T
        cutoff = _kth_largest(approx_scores, k)[:, None]
        rows, columns = np.nonzero(
            approx_scores >= cutoff - _ROUNDING_TOLERANCE * np.abs(cutoff)
        )
        # BLAS may round equal vectors differently; rescoring pair by pair makes their ties exact.
        scores = (batch[rows] * vectors[columns]).sum(axis=1)
        order = np.lexsort((ids[columns], -scores, rows))
        top_indices = order[
            np.searchsorted(rows, np.arange(len(batch)))[:, None] + np.arange(k)
        ]
        best_ids.append(ids[columns[top_indices]])
        best_scores.append(scores[top_indices])
    return np.vstack(best_ids), np.vstack(best_scores)


def _search_first_block(
    queries: DataFrame, block: DataFrame, max_norms: list[float], k: int
) -> DataFrame:
    """Search the first block and compute each query's ``reach``, the number of blocks left to search."""
    broadcast = queries.sparkSession.sparkContext.broadcast(
        (block.toArrow(), np.array(max_norms))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates, remaining_max_norms = broadcast.value
        first_block = _build_candidate_block(candidates)
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            ids, scores = _best_matches(vectors, first_block, k)
            n_viable_blocks = _count_viable_candidates(
                vectors, scores[:, -1], remaining_max_norms
            )
            yield pa.record_batch(
                [
                    batch["id"],
                    as_lists(ids),
                    as_lists(scores),
                    batch["vector"],
                    n_viable_blocks,
                ],
                ["query_id", "match_id", "score", "vector", "reach"],
            )

    return queries.mapInArrow(
        search, f"{_MATCHES_SCHEMA}, vector array<double>, reach bigint"
    )


def _search_remaining_blocks(
    initial_matches: DataFrame, ranked: DataFrame, block_rows: int, k: int
) -> DataFrame:
    """Search the remaining blocks. Each task pairs one block with a similarly sized shard of its queries."""
    pending_queries = initial_matches.filter("reach > 0")
    n_shards = max(1, math.ceil(pending_queries.count() / block_rows))
    probes = pending_queries.selectExpr(
        "explode(sequence(1, reach)) AS block",
        f"pmod(xxhash64(query_id), {n_shards}) AS shard",
        "query_id",
        "vector",
    )
    block_shards = checkpoint(probes.select("block", "shard").distinct())
    candidates = ranked.select("block", "id", "vector")
    replicas = many_to_many_join(
        block_shards, candidates, "block", "shard", "id", slice_rows=2048
    )

    def search(query_shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, scores = _best_matches(
            as_matrix(query_shard["vector"]), _build_candidate_block(block), k
        )
        columns = [query_shard["query_id"], as_lists(ids), as_lists(scores)]
        return pa.table(columns, ["query_id", "match_id", "score"])

    group_keys = ("block", "shard")
    return (
        probes.groupBy(*group_keys)
        .cogroup(replicas.groupBy(*group_keys))
        .applyInArrow(search, _MATCHES_SCHEMA)
    )


def _explode_matches(matches: DataFrame) -> DataFrame:
    exploded = matches.selectExpr("query_id", "posexplode(arrays_zip(match_id, score))")
    return exploded.selectExpr("query_id", "pos + 1 AS place", "col.*")


def top_dot_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``(query_id, place, match_id, score)``.

    ``place`` is the 1-based rank by descending dot product, with ties broken by the smaller id.
    """
    require_positive(k=k)
    n_candidates, dim = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_candidates:
        return create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
    block_rows = max(k, block_values // dim)
    if n_candidates <= block_rows:
        return _explode_matches(_search_first_block(queries, candidates, [], k))

    with_norms = candidates.withColumn("length", F.sqrt(dot("vector", "vector", dim)))
    ranked = with_global_row_number(
        with_norms, [F.desc("length"), "id"], "rank"
    ).withColumn("block", F.expr(f"rank div {block_rows}"))
    block_heads = ranked.filter(f"block > 0 AND rank = block * {block_rows}").select(
        "length"
    )
    max_norms = sorted((row.length for row in block_heads.collect()), reverse=True)
    first_block = ranked.filter("block = 0").select("id", "vector")
    initial_matches = checkpoint(
        _search_first_block(queries, first_block, max_norms, k)
    )
    remaining_matches = _search_remaining_blocks(initial_matches, ranked, block_rows, k)
    matches = _explode_matches(initial_matches).union(
        _explode_matches(remaining_matches)
    )
    return top_k_per_group(
        matches, ["query_id"], [F.desc("score"), "match_id"], k, "place"
    )
