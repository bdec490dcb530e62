"""Corpus vocabulary that maps each word to a unique model row."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordering import with_global_row_number


class Vocabulary(NamedTuple):
    """``words`` has columns ``(word, occurrences, row)``. ``row`` is a zero-based index by descending frequency."""

    words: DataFrame
    n_words: int
    n_occurrences: int


def build_vocabulary(texts: DataFrame, min_count: int = 1) -> Vocabulary:
    """Count and index the words that occur at least ``min_count`` times in the array column ``words``."""
    counts = (
        texts.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") >= min_count)
    )
    words = with_global_row_number(counts, [F.desc("occurrences"), "word"], "row")
    n_words, n_occurrences = words.agg(F.count("*"), F.sum("occurrences")).first()
    return Vocabulary(words, n_words, n_occurrences or 0)
