"""Latent Dirichlet allocation using variational inference (Hoffman, Blei and Bach, NIPS 2010).

The model has one row per term, holding its smoothed count in each topic. Each iteration sends every
document block only the rows for its terms, then sums the resulting expected counts. In contrast,
MLlib's full-corpus optimizer shuffles a vector per document-term pair, and its online optimizer
holds the whole model in one process.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.linalg.batches import as_lists
from millrace.linalg.model_table import (
    SHARD_VALUES,
    Block,
    ModelTable,
    pack_blocks,
    init_model,
)
from millrace.operators.partitioning import choose_task_count
from millrace.options import require_choice, require_positive

OPTIMIZERS = ("em", "online")

_MIN_BATCH_DOCUMENTS = 128
_DOCUMENT_STEPS = 10
_ENTRIES_PER_CHUNK = 20_000
_MAX_BLOCK_ENTRIES = 2_000_000


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` using four steps of the recurrence and then the asymptotic series."""
    shifted = x + 4
    series = -1 / (2 * shifted) - 1 / (12 * shifted**2) + 1 / (120 * (shifted**2) ** 2)
    return shifted * np.exp(series - sum(1 / (x + step) for step in range(4)))


def _pack_block(entries: pa.Table) -> Block:
    entries = entries.sort_by([("doc_id", "ascending"), ("row", "ascending")])
    rows, terms = np.unique(entries["row"].to_numpy(), return_inverse=True)
    doc_ids, lengths = entries["doc_id"].value_counts().flatten()
    counts = entries["count"].to_numpy()
    offsets = np.append(0, lengths.to_numpy().cumsum())
    return {
        "rows": rows,
        "terms": terms.astype(np.int32),
        "counts": counts,
        "ids": doc_ids,
        "offsets": offsets,
    }


def _infer_topics(
    topic_sizes: np.ndarray, block: Block, values: np.ndarray
) -> Iterator[tuple]:
    """Yield document-topic weights (gamma), term indices and expected counts by topic for each document chunk."""
    term_weights = (_exp_digamma(values) / _exp_digamma(topic_sizes)).T.copy()
    k = len(topic_sizes)
    offsets = block["offsets"]
    chunk_bounds = np.unique(
        np.searchsorted(
            offsets, [*range(0, offsets[-1], _ENTRIES_PER_CHUNK), offsets[-1]]
        )
    )
    for start, end in pairwise(chunk_bounds):
        terms, counts = (
            block[name][offsets[start] : offsets[end]] for name in ("terms", "counts")
        )
        lengths = np.diff(offsets[start : end + 1])
        weights = term_weights.take(terms, axis=1)
        gamma = np.ones((k, len(lengths)))
        for _ in range(_DOCUMENT_STEPS):
            expected_counts = _exp_digamma(gamma).repeat(lengths, axis=1)
            expected_counts *= weights
            expected_counts *= counts / (expected_counts.sum(axis=0) + 1e-200)
            gamma = (
                np.add.reduceat(expected_counts, lengths.cumsum() - lengths, axis=1)
                + 1 / k
            )
        yield gamma, terms, expected_counts


def _expected_counts(
    topic_sizes: np.ndarray, block: Block, values: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the block's expected term-topic counts and its number of documents."""
    totals = np.zeros(values.T.shape)
    for _, terms, expected_counts in _infer_topics(topic_sizes, block, values):
        for topic_totals, topic_counts in zip(totals, expected_counts):
            np.add.at(topic_totals, terms, topic_counts)
    return totals.T, len(block["ids"])


def _update_topics(
    pace: float, n_documents: int, values: np.ndarray, counts: np.ndarray, n_seen: float
) -> np.ndarray:
    return values + pace * (
        counts * (n_documents / n_seen) + 1 / values.shape[1] - values
    )


def _infer_topic_mixtures(
    topic_sizes: np.ndarray, block: Block, values: np.ndarray
) -> list[pa.RecordBatch]:
    gamma = np.hstack(
        [chunk_gamma for chunk_gamma, _, _ in _infer_topics(topic_sizes, block, values)]
    )
    return [
        pa.record_batch(
            {"doc_id": block["ids"], "mixture": as_lists((gamma / gamma.sum(0)).T)}
        )
    ]


def _topic_sizes(model: ModelTable) -> np.ndarray:
    return model.total(partial(np.sum, axis=0))


class TermTopics(NamedTuple):
    """LDA results, as DataFrames of ``(row, topic_no, weight)`` and ``(doc_id, mixture)``."""

    term_weights: DataFrame
    document_mixtures: DataFrame


def fit_term_topics(
    entries: DataFrame,
    n_terms: int,
    optimizer: str,
    k: int = 20,
    iterations: int = 20,
    seed: int = 5,
    shard_values: int = SHARD_VALUES,
) -> TermTopics:
    """Fit LDA to a non-empty DataFrame of ``(doc_id, row, count)``, with symmetric priors of ``1 / k``.

    'em' recomputes the topics from all documents in each iteration. 'online' randomly splits the
    documents into mini-batches and updates the topics from one per iteration, using each at least once.
    """
    require_choice("optimizer", optimizer, OPTIMIZERS)
    require_positive(k=k, iterations=iterations)
    spark = entries.sparkSession
    draws = Draws(seed).child("topics")
    n_documents, n_entries = entries.agg(
        F.count_distinct(F.struct("doc_id")), F.count("*")
    ).first()
    n_batches = (
        1
        if optimizer == "em"
        else min(iterations, math.ceil(n_documents / _MIN_BATCH_DOCUMENTS))
    )
    n_tasks = choose_task_count(
        spark, math.ceil(n_entries / n_batches), _ENTRIES_PER_CHUNK, _MAX_BLOCK_ENTRIES
    )
    block_key_sql = f"{draws.integer(n_batches, 'batch', 'doc_id')} * {n_tasks} + {draws.integer(n_tasks, 'task', 'doc_id')}"
    blocks = pack_blocks(entries, F.expr(block_key_sql), n_tasks, _pack_block)

    model = init_model(
        spark,
        n_terms,
        k,
        lambda rows: 0.8 + 0.4 * draws.table("start", rows, k),
        shard_values,
    )
    for iteration in range(iterations):
        batch = blocks.filter(f"key div {n_tasks} = {iteration % n_batches}")
        learning_rate = (iteration + 2) ** -0.51 if optimizer == "online" else 1.0
        model = model.updated(
            batch,
            partial(_expected_counts, _topic_sizes(model)),
            partial(_update_topics, learning_rate, n_documents),
        )

    topic_sizes = _topic_sizes(model)
    counts = model.to_frame().select(
        "row", F.posexplode("values").alias("topic_no", "count")
    )
    return TermTopics(
        counts.select(
            "row",
            "topic_no",
            (F.col("count") / F.get(F.lit(topic_sizes), "topic_no")).alias("weight"),
        ),
        model.map_blocks(
            blocks,
            partial(_infer_topic_mixtures, topic_sizes),
            "doc_id bigint, mixture array<double>",
        ),
    )
