"""LDA topic models of text, with a separate weight for every vocabulary word."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning import lda
from millrace.learning.vocabulary import build_vocabulary
from millrace.linalg.model_table import SHARD_VALUES
from millrace.operators.joins import size_aware_lookup_join
from millrace.options import require_choice
from millrace.storage.scratch import checkpoint


class Topics(NamedTuple):
    """Word weights ``(topic_no, word, weight)`` and per-document topic mixtures ``(doc_id, mixture)``."""

    word_weights: DataFrame
    document_mixtures: DataFrame


def fit_topics(
    texts: DataFrame,
    optimizer: str,
    k: int = 20,
    iterations: int = 20,
    seed: int = 5,
    shard_values: int = SHARD_VALUES,
) -> Topics | None:
    """Fit a topic model on ``(doc_id, words)`` rows.

    A document may span multiple rows. Returns None if the vocabulary is empty.
    """
    require_choice("optimizer", optimizer, lda.OPTIMIZERS)
    vocabulary = build_vocabulary(texts)
    if not vocabulary.n_words:
        return None
    words = vocabulary.words.select("word", "row")
    tokens = texts.select("doc_id", F.explode("words").alias("word"))
    term_counts = checkpoint(
        size_aware_lookup_join(tokens, words, ["word"]).groupBy("doc_id", "row").count()
    )
    topics = lda.fit_term_topics(
        term_counts, vocabulary.n_words, optimizer, k, iterations, seed, shard_values
    )
    return Topics(
        topics.term_weights.join(words, "row").select("topic_no", "word", "weight"),
        topics.document_mixtures,
    )
