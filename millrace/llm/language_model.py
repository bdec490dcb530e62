"""A distributed trigram language model, stored as sharded Elias-Fano tries in a shared directory.

Each n-gram order is smoothed towards the next lower order by a Dirichlet prior (MacKay and Peto, 1995)::

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w) + m(v) P(w)) / (c(v) + m(v)),      m(v) = word_prior * sqrt(c(v) + 1)
    P(w | u v) = (c(u v w) + pair_prior P(w | v)) / (c(u v) + pair_prior)

Each trie node stores the quantized log10 ratio of its probability to the backoff probability,
combined with the backoff weight for the next token. A token's score is therefore a sum along one
path in one shard. Trigrams are shuffled to their shards, so a task loads only one shard at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from math import log10
from operator import itemgetter
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import list_array, map_texts, lengths_to_offsets, run_starts
from millrace.llm.ngram_trie import (
    SHORT_CODES,
    Trie,
    is_long,
    sorting_order,
    word_ids,
    write_trie,
)
from millrace.llm.parcels import unpack_messages, pack_messages
from millrace.llm.trigrams import (
    END,
    SHARD_PAYLOAD_SCHEMA,
    WordDictionary,
    ShardRouter,
    split_tokens,
)
from millrace.llm.words import combine_hashes
from millrace.operators.partitioning import get_parallelism, choose_task_count
from millrace.options import require_positive
from millrace.session import create_small_dataframe
from millrace.storage.filesystem import qualify_path
from millrace.storage.scratch import (
    checkpoint,
    cleanup_shuffle_files,
    create_scratch_dir,
    stored,
)

Counts = TypeVar("Counts", np.ndarray, Column)

SHARD_TOKENS = 1_000_000

_SLICE_BYTES = 8 << 20
# Offset the quantized scores because messages encode small positive integers most compactly.
_STEP_BIAS = 1 << 15
_NO_ID = -(1 << 63)
_SETTINGS_SCHEMA = (
    "n_tokens long, n_words long, n_shards int, min_common long, "
    "word_prior double, pair_prior double, step double, n_bytes long"
)


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior strengths, in tokens, and the quantization ``step`` for log10 values."""

    word_prior: float = 50.0
    pair_prior: float = 200.0
    step: float = 1 / 64

    def __post_init__(self) -> None:
        require_positive(**vars(self))

    def prior_after(self, count: Counts) -> Counts:
        """Return a context word's prior strength, which grows with its count like its number of distinct successors."""
        return self.word_prior * (count + 1) ** 0.5

    def back_off_after(self, count: Counts) -> Counts:
        return self.prior_after(count) / (count + self.prior_after(count))


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 0), np.int64)
    for chunk in unpack_messages(
        (reply.as_py() for batch in batches for reply in batch["reply"]), 2, rising=True
    ):
        combined = np.hstack([totals, chunk - [[_STEP_BIAS], [0]]])
        steps, doc_ids = combined.take(np.argsort(combined[1]), axis=1)
        starts = run_starts(doc_ids)
        totals = np.stack([np.add.reduceat(steps, starts), doc_ids[starts]])
    yield pa.record_batch({"doc_id": totals[1], "steps": totals[0]})


def _merge_counts(
    messages: Iterable[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams in trie order, their total counts, and the long codes they contain."""
    trigrams = np.zeros((3, 0), np.int64)
    counts = np.zeros(0, np.int64)
    long_codes = np.zeros(0, np.int64)
    for chunk in unpack_messages(messages, 4):
        trigrams = np.hstack([trigrams, chunk[:3]])
        counts = np.append(counts, chunk[3])
        long_codes = np.unique(trigrams[is_long(trigrams)])
        order = sorting_order(word_ids(trigrams, long_codes))
        trigrams = trigrams.take(order, axis=1)
        starts = run_starts(*trigrams)
        trigrams = trigrams.take(starts, axis=1)
        counts = np.add.reduceat(counts[order], starts)
    return trigrams, counts, long_codes


@dataclass(frozen=True)
class LanguageModel:
    """A saved model's location and metadata. Words with a count of at least ``min_common`` have short codes."""

    folder: str
    n_tokens: int
    n_words: int
    n_shards: int
    min_common: int
    smoothing: Smoothing

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        settings = spark.read.parquet(f"{model_dir}/settings").first()
        return cls(
            qualify_path(spark, model_dir), *settings[:4], Smoothing(*settings[4:7])
        )

    def _vocabulary(self, spark: SparkSession) -> tuple[ShardRouter, DataFrame]:
        """Return a shard router backed by the broadcast common words, and a DataFrame of the rare words."""
        words = spark.read.schema("word long, count long").parquet(
            f"{self.folder}/vocabulary"
        )
        common = words.filter(F.col("count") >= self.min_common).toArrow()
        arrays = WordDictionary.arrange(
            common["word"].to_numpy(), common["count"].to_numpy()
        )
        router = ShardRouter(
            WordDictionary(spark.sparkContext.broadcast(arrays)), self.n_shards
        )
        return router, words.filter(F.col("count") < self.min_common)

    def _shard_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06}.trie"

    def _node_values(
        self,
        trigrams: np.ndarray,
        counts: np.ndarray,
        word_counts: np.ndarray,
        end_code: int,
    ) -> list[np.ndarray]:
        smoothing = self.smoothing
        bigram_starts = run_starts(*trigrams[:2])
        bigram_counts = np.repeat(
            np.add.reduceat(counts, bigram_starts),
            np.diff(bigram_starts, append=len(counts)),
        )
        prior = smoothing.prior_after(word_counts[1])
        pseudocounts = prior * (word_counts[0] + 1) / (self.n_tokens + self.n_words + 1)
        bigram_prob = (bigram_counts + pseudocounts) / (word_counts[1] + prior)
        # No token follows the end token, and a text's first token has only the end token as context.
        backoff = np.where(
            trigrams[0] == end_code,
            1,
            smoothing.pair_prior / (bigram_counts + smoothing.pair_prior),
        )
        trigram_ratio = np.where(
            trigrams[1] == end_code,
            1,
            1 + counts / (smoothing.pair_prior * bigram_prob),
        )
        ratios = (
            np.ones(len(counts)),
            (1 + bigram_counts / pseudocounts) * backoff,
            trigram_ratio,
        )
        return [
            np.rint(np.log10(ratio) / smoothing.step).astype(np.int64)
            for ratio in ratios
        ]

    def _build_shard(
        self, dictionary: WordDictionary, shard: int, batches: Iterator[pa.RecordBatch]
    ) -> int:
        """Build a shard from rows containing either packed trigram counts or a rare word and its count."""
        rare_word_batches = []

        def iter_messages() -> Iterator[bytes]:
            for batch in batches:
                rare_word_batches.append(batch.select(["word", "count"]).drop_null())
                yield from batch["parcel"].drop_null().to_pylist()

        trigrams, counts, long_codes = _merge_counts(iter_messages())
        words = pa.Table.from_batches(rare_word_batches).sort_by("word")
        word_counts = np.stack([dictionary.counts(codes) for codes in trigrams[:2]])
        is_rare = is_long(trigrams[:2])
        word_counts[is_rare] = words["count"].to_numpy()[
            np.searchsorted(words["word"].to_numpy(), trigrams[:2][is_rare])
        ]
        values = self._node_values(
            trigrams, counts, word_counts, dictionary.encode(np.array([END]))[0]
        )
        return write_trie(
            self._shard_path(shard), word_ids(trigrams, long_codes), values, long_codes
        )

    def _build(self, docs: DataFrame) -> None:
        spark = docs.sparkSession
        router, rare_words = self._vocabulary(spark)

        def build_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "n_bytes": [
                        self._build_shard(router.dictionary, key[0].as_py(), batches)
                    ]
                }
            )

        messages = map_texts(
            docs, router.counted_parcels, SHARD_PAYLOAD_SCHEMA, slice_bytes=_SLICE_BYTES
        )
        docs_to_scan = docs.filter(F.lit(self.min_common > 1))
        shard_words = map_texts(
            docs_to_scan,
            router.uncommon_words,
            "shard int, word long",
            slice_bytes=_SLICE_BYTES,
        )
        inputs = spark.range(self.n_shards).select(
            F.col("id").cast("int").alias("shard")
        )
        for df in (messages, shard_words.join(rare_words, "word")):
            inputs = inputs.unionByName(df, allowMissingColumns=True)
        shards = (
            inputs.repartition(get_parallelism(spark), "shard")
            .groupBy("shard")
            .applyInArrow(build_shard, "n_bytes long")
        )
        total_size_df = shards.agg(F.sum("n_bytes"))
        (n_bytes,) = total_size_df.collect()[0]
        cleanup_shuffle_files(total_size_df)
        settings = (
            self.n_tokens,
            self.n_words,
            self.n_shards,
            self.min_common,
            *astuple(self.smoothing),
            n_bytes,
        )
        create_small_dataframe(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            f"{self.folder}/settings"
        )

    def _word_scores(
        self, docs: DataFrame, dictionary: WordDictionary, rare_words: DataFrame
    ) -> DataFrame:
        """Compute unigram score terms, using a broadcast lookup for common words and a join for rare words."""

        def score_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
            tokens = split_tokens(texts)
            counts = dictionary.counts(dictionary.encode(tokens.distinct))
            terms = (
                np.sign(counts),
                np.log10(counts + 1),
                np.log10(self.smoothing.back_off_after(counts)),
            )
            sums = [
                np.add.reduceat(term[tokens.index], tokens.offsets[:-1])
                for term in terms
            ]
            n_tokens = np.diff(tokens.offsets)
            unmatched = tokens.index[(counts == 0)[tokens.index]]
            return [
                doc_ids,
                n_tokens,
                *sums,
                list_array(
                    tokens.distinct[unmatched], lengths_to_offsets(n_tokens - sums[0])
                ),
            ]

        schema = "doc_id long, n_tokens long, n_known long, log_counts double, context double, others array<long>"
        common_scores = stored(
            map_texts(docs, score_batch, schema, "doc_id", slice_bytes=_SLICE_BYTES)
        )
        rare_tokens = common_scores.select(
            "doc_id", F.explode("others").alias("word")
        ).join(rare_words, "word")
        count = F.col("count")
        terms = (
            F.lit(0),
            F.lit(1),
            F.log10(count + 1),
            F.log10(self.smoothing.back_off_after(count)),
        )
        return common_scores.drop("others").union(rare_tokens.select("doc_id", *terms))

    def _trie_scores(self, docs: DataFrame, router: ShardRouter) -> DataFrame:
        """Compute score terms from the tries. Adaptive query execution splits skewed shards across tasks.

        The number of shards a document touches grows with the model, so results are also packed into messages.
        """
        n_buckets = get_parallelism(docs.sparkSession)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["shard"].to_pylist(), batch["parcel"])
            )
            for shard, shard_rows in groupby(rows, itemgetter(0)):
                trie = Trie(self._shard_path(shard))
                for chunk in unpack_messages(
                    (message.as_py() for _, message in shard_rows), 4, rising=True
                ):
                    starts = run_starts(chunk[3])
                    steps = np.add.reduceat(trie.path_sums(chunk[:3]), starts)
                    doc_ids = chunk[3, starts]
                    replies = pack_messages(
                        combine_hashes([doc_ids]) % n_buckets,
                        [steps + _STEP_BIAS, doc_ids],
                        True,
                    )
                    yield pa.record_batch(list(replies), ["bucket", "reply"])

        return (
            map_texts(
                docs,
                router.addressed_parcels,
                SHARD_PAYLOAD_SCHEMA,
                "doc_id",
                slice_bytes=_SLICE_BYTES,
            )
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(score_partition, "bucket long, reply binary")
            .groupBy("bucket")
            .applyInArrow(_sum_by_document, "doc_id long, steps long")
            .select("doc_id", (F.col("steps") * self.smoothing.step).alias("context"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

        Both scores are log10 probabilities of the full text, including the end token: ``base_score``
        uses unigrams and ``score`` uses trigrams. A null or empty text contains only the end token.
        Rows with the same id are summed as one document, as are all rows with a null id. Other
        columns are ignored regardless of name. Empty input returns an empty DataFrame.
        """
        docs = docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
            "text",
        )
        router, rare_words = self._vocabulary(docs.sparkSession)
        base_score = F.sum("log_counts") - F.sum("n_tokens") * log10(
            self.n_tokens + self.n_words + 1
        )
        return (
            self._word_scores(docs, router.dictionary, rare_words)
            .unionByName(self._trie_scores(docs, router), allowMissingColumns=True)
            .groupBy(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"))
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                base_score.alias("base_score"),
                (base_score + F.sum("context")).alias("score"),
            )
        )


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = split_tokens(texts)
    counts = np.bincount(tokens.index, minlength=len(tokens.distinct))
    return tokens.distinct[counts > 0], counts[counts > 0]


def _write_vocabulary(
    docs: DataFrame, path: str, common_words: int
) -> tuple[int, int, int]:
    """Write word counts to ``path`` and return the token count, vocabulary size and common-word threshold.

    The threshold is the smallest power of two that at most ``common_words`` word counts meet or exceed.
    """
    word_counts = map_texts(
        docs, _count_words, "word long, count long", slice_bytes=_SLICE_BYTES
    )
    word_counts = word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary = checkpoint(word_counts)
    cleanup_shuffle_files(word_counts)
    vocabulary.write.parquet(path)
    histogram = (
        vocabulary.groupBy(F.length(F.bin("count")).alias("bits"))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    n_tokens, n_words, min_common = 0, 0, 1
    for bits, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        n_tokens = n_tokens + bucket_tokens
        n_words = n_words + bucket_words
        if n_words > common_words:
            min_common = max(min_common, 1 << bits)
    return n_tokens, n_words, min_common


def fit_language_model(
    docs: DataFrame,
    model_dir: str | None = None,
    smoothing: Smoothing | None = None,
    shard_tokens: int = SHARD_TOKENS,
    common_words: int = SHORT_CODES,
) -> LanguageModel:
    """Count the unigrams, bigrams and trigrams in ``text`` and save the model to a new ``model_dir``.

    Text is split on ASCII whitespace, with A-Z lowercased. Null text is treated as empty and duplicate
    rows are counted each time. Empty input produces a model that assigns probability 1 to every text.
    Each shard is built from about ``shard_tokens`` tokens, using roughly 200 bytes of task memory per
    token. Up to ``common_words`` words are broadcast to reduce message size. Neither setting affects scores.
    """
    require_positive(shard_tokens=shard_tokens)
    spark = docs.sparkSession
    model_dir = qualify_path(spark, model_dir or create_scratch_dir(spark))
    n_tokens, n_words, min_common = _write_vocabulary(
        docs, f"{model_dir}/vocabulary", min(common_words, SHORT_CODES)
    )
    n_shards = max(
        1, choose_task_count(spark, n_tokens, max(1, shard_tokens // 10), shard_tokens)
    )
    model = LanguageModel(
        model_dir, n_tokens, n_words, n_shards, min_common, smoothing or Smoothing()
    )
    model._build(docs)
    return model
