"""Word embeddings using skip-gram with negative sampling (Mikolov et al., NIPS 2013).

MLlib's implementation holds every word's vectors in each task, which limits the vocabulary size.
Here each block of sentences trains local copies of only the vectors it uses and returns the deltas.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.learning.vocabulary import build_vocabulary
from millrace.linalg.model_table import SHARD_VALUES, Block, pack_blocks, init_model
from millrace.operators.joins import size_aware_lookup_join
from millrace.options import require_positive
from millrace.session import create_small_dataframe

_MIN_BLOCK_WORDS = 40_000
_MAX_BLOCK_WORDS = 500_000
# Maximum number of times per pass that block deltas are merged into the model.
_MERGES_PER_PASS = 4
_WORDS_PER_STEP = 64
_NEGATIVE_SAMPLES = 5
_NOISE_WORDS_PER_STEP = 32
_LEARNING_RATE = 0.05
# A block's update to a word saturates after about this many occurrences.
_DAMPING_OCCURRENCES = 20


def _pack_block(words: pa.Table) -> Block:
    words = words.sort_by([("sentence", "ascending"), ("position", "ascending")])
    rows, tokens, counts = np.unique(
        words["row"].to_numpy(), return_inverse=True, return_counts=True
    )
    sentences = words["sentence"].to_numpy()
    return {
        "rows": rows,
        "tokens": tokens.astype(np.int32),
        "counts": counts,
        "sentences": sentences,
    }


def _apply_updates(vectors: np.ndarray, words: np.ndarray, updates: np.ndarray) -> None:
    """Apply each word's summed updates in place, divided by the square root of its count in the step."""
    same_word = (words[:, None] == words).astype(np.float32)
    vectors[words] += (
        same_word @ updates / np.sqrt(same_word.sum(axis=1, keepdims=True))
    )


@dataclass(frozen=True)
class _SkipGram:
    """Skip-gram trainer. Each model row holds a word's input vector followed by its context vector."""

    size: int
    window: int
    draws: Draws

    def start(self, rows: np.ndarray) -> np.ndarray:
        return (
            (self.draws.table("start", rows, 2 * self.size) - 0.5)
            / math.sqrt(self.size)
        ).astype(np.float32)

    def train(
        self, merge_index: int, n_merges: int, block: Block, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Train on one block and return each word's delta, with its merge weight (0 to 1) as the last column."""
        input_vectors, context_vectors = (half.copy() for half in np.hsplit(values, 2))
        tokens = block["tokens"]
        sentences = block["sentences"]
        noise_weights = block["counts"] ** 0.75
        starts = range(0, len(tokens), _WORDS_PER_STEP)
        rng = self.draws.once("noise", merge_index, len(tokens))
        noise = rng.choice(
            len(noise_weights),
            (len(starts), _NOISE_WORDS_PER_STEP),
            p=noise_weights / noise_weights.sum(),
        )
        for start, noise_words in zip(starts, noise):
            centre_pos = np.arange(start, min(start + _WORDS_PER_STEP, len(tokens)))
            context_pos = np.arange(
                max(start - self.window, 0),
                min(centre_pos[-1] + self.window + 1, len(tokens)),
            )
            distances = np.abs(centre_pos[:, None] - context_pos)
            is_pair = (
                (distances > 0)
                & (distances <= self.window)
                & (sentences[centre_pos, None] == sentences[context_pos])
            )
            pair_weights = (is_pair * (1 - (distances - 1) / self.window)).astype(
                np.float32
            )

            input_words = tokens[centre_pos]
            output_words = np.concatenate([tokens[context_pos], noise_words])
            inputs = input_vectors[input_words]
            outputs = context_vectors[output_words]
            grads = -(1 + np.tanh(inputs @ outputs.T / 2)) / 2
            grads[:, : len(context_pos)] = (
                1 + grads[:, : len(context_pos)]
            ) * pair_weights
            grads[:, len(context_pos) :] *= pair_weights.sum(axis=1, keepdims=True) * (
                _NEGATIVE_SAMPLES / _NOISE_WORDS_PER_STEP
            )
            grads *= _LEARNING_RATE * (
                1 - (merge_index + start / len(tokens)) / n_merges
            )
            _apply_updates(input_vectors, input_words, grads @ outputs)
            _apply_updates(context_vectors, output_words, grads.T @ inputs)
        merge_weights = np.minimum(block["counts"] / _DAMPING_OCCURRENCES, 1).astype(
            np.float32
        )
        return (
            np.column_stack(
                [np.hstack([input_vectors, context_vectors]) - values, merge_weights]
            ),
            0.0,
        )


def _merge(values: np.ndarray, sums: np.ndarray, _: float) -> np.ndarray:
    """Merge block deltas into the model, summing them for rare words and averaging them for frequent words."""
    return values + sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def word_vectors(
    sentences: DataFrame,
    id_column: str,
    size: int = 100,
    min_count: int = 5,
    window: int = 5,
    passes: int = 3,
    seed: int = 0,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``(word, occurrences, embedding)`` for each word that occurs at least ``min_count`` times.

    Block assignment depends only on the corpus and the seed, so the vectors are independent of the Spark cluster.
    """
    require_positive(size=size, window=window, passes=passes)
    spark = sentences.sparkSession
    vocabulary = build_vocabulary(sentences, min_count)
    if not vocabulary.n_words:
        return create_small_dataframe(
            spark, [], "word string, occurrences bigint, embedding array<double>"
        )

    n_small_blocks, n_large_blocks = (
        math.ceil(vocabulary.n_occurrences / block_size)
        for block_size in (_MIN_BLOCK_WORDS, _MAX_BLOCK_WORDS)
    )
    n_tasks = max(
        math.ceil(n_large_blocks / _MERGES_PER_PASS), math.isqrt(2 * n_small_blocks)
    )
    n_blocks = n_tasks * min(_MERGES_PER_PASS, math.ceil(n_small_blocks / n_tasks))
    sentence_hash = F.xxhash64(F.lit(seed), id_column).alias("sentence")
    words = sentences.select(
        sentence_hash, F.posexplode("words").alias("position", "word")
    )
    words = size_aware_lookup_join(
        words, vocabulary.words.select("word", "row"), ["word"]
    ).drop("word")
    blocks = pack_blocks(
        words, F.pmod("sentence", F.lit(n_blocks)), n_tasks, _pack_block
    )

    trainer = _SkipGram(size, window, Draws(seed).child("word vectors"))
    batch_key = F.expr(f"key div {n_tasks}")
    model = init_model(
        spark, vocabulary.n_words, 2 * size + 1, trainer.start, shard_values
    )
    schedule = (
        sorted(
            batch_id for (batch_id,) in blocks.select(batch_key).distinct().collect()
        )
        * passes
    )
    for merge_index, batch_id in enumerate(schedule):
        model = model.updated(
            blocks.filter(batch_key == batch_id),
            partial(trainer.train, merge_index, len(schedule)),
            _merge,
        )
    embedding = F.slice("values", 1, size).alias("embedding")
    return vocabulary.words.join(model.to_frame(), "row").select(
        "word", "occurrences", embedding
    )
