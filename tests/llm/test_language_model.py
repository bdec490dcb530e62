import random
import zlib
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs, jobs_sql
from millrace.llm.elias_fano import EliasFano, PackedInts
from millrace.llm.language_model import LanguageModel, Smoothing, fit_language_model
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import assert_matches_sql

SMOOTHING = Smoothing(word_prior=2.0, pair_prior=3.0, step=1e-7)
END = " "


class ReferenceLanguageModel:
    """Reference implementation of the smoothed trigram model, using in-memory counters."""

    def __init__(self, texts: list[str]):
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            for ngram in self.trigrams(text):
                for start in range(len(ngram)):
                    self.grams[ngram[start:]] += 1
                    self.contexts[ngram[start:-1]] += 1
        self.n_words = sum(len(ngram) == 1 for ngram in self.grams)

    @staticmethod
    def trigrams(text: str) -> list[tuple]:
        tokens = (END, *text.split(), END)
        return [tokens[max(i - 2, 0) : i + 1] for i in range(1, len(tokens))]

    def probability(self, ngram: tuple) -> float:
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.grams[ngram] + 1) / (context_count + self.n_words + 1)
        prior = (
            SMOOTHING.prior_after(context_count)
            if len(ngram) == 2
            else SMOOTHING.pair_prior
        )
        return (self.grams[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def score(self, text: str) -> float:
        return sum(log10(self.probability(ngram)) for ngram in self.trigrams(text))


def generate_skewed_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 40)))
        for _ in range(count)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**40) | st.integers(0, 50)),
    st.lists(st.integers(0, 2**41) | st.integers(0, 60)),
)
def test_elias_fano_access_and_successor(values, queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        queries + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    successors, is_exact_match = sequence.successor(queries)
    assert successors.tolist() == np.searchsorted(values, queries).tolist()
    assert is_exact_match.tolist() == np.isin(queries, values).tolist()


def test_sequences_are_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    assert len(EliasFano.encode(values)) * 8 / len(values) < 10.1
    signed = np.arange(-500, 500)
    assert len(PackedInts.encode(signed)) < 1300
    assert (
        PackedInts(PackedInts.encode(signed))[np.arange(1000)].tolist()
        == signed.tolist()
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a b c", "", "b b b"])
    for context in [(END,), *product([END, "a", "b", "z"], "abz")]:
        total = sum(
            model.probability((*context, token))
            for token in ("a", "b", "c", END, "unknown")
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_tokens": 300, "common_words": 6}, {"common_words": 0}]
)
def test_scores_match_reference_regardless_of_sharding(spark, sizes):
    train_texts = generate_skewed_texts(150, 1) + ["hot pair " * 2000]
    eval_texts = train_texts[:40] + generate_skewed_texts(60, 2) + ["hot pair " * 50]
    model = fit_language_model(
        documents(spark, enumerate(train_texts)), smoothing=SMOOTHING, **sizes
    )
    scores = dict(
        model.score(documents(spark, enumerate(eval_texts)))
        .select("doc_id", "score")
        .collect()
    )
    reference = ReferenceLanguageModel(train_texts)
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in enumerate(eval_texts)},
        abs=1e-4,
    )


def test_saved_model_scores_training_word_order_higher(spark, tmp_path):
    fit_language_model(
        documents(spark, [(1, "the cat sat down")] * 200), str(tmp_path / "a model")
    )
    model = LanguageModel.load(spark, str(tmp_path / "a model"))
    docs = documents(spark, [(1, "The cat sat down"), (2, "sat the down cat")])
    original, shuffled = sorted(model.score(docs).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, tmp_path
):
    result = jobs.language_model_scores(spark, sample_dir).toArrow()
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    pq.write_table(
        docs.append_column("held_out", [held_out]), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        result.drop_columns("score"), jobs_sql.WORD_SCORES_SQL, str(tmp_path)
    )
    held_out_scores = result.filter(result["held_out"]).to_pandas()
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = documents(spark, EDGE_CASE_DOCS, "score", "word", "count", "shard")
    rows = {row.doc_id: row for row in fit_language_model(docs).score(docs).collect()}
    n_tokens = {
        901: 1,
        902: 1,
        903: 1,
        904: 300_001,
        905: 20,
        906: 16,
        None: 10,
        -(2**62): 2,
        2**63 - 1: 3,
    }
    assert {doc_id: row.n_tokens for doc_id, row in rows.items()} == n_tokens
    assert all(
        row.n_known == row.n_tokens and -1e7 < row.score < 0 for row in rows.values()
    )


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "any text")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
