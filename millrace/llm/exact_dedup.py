"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, and those that share a length are grouped by a prefix hash. Only the
remaining duplicate candidates are normalised and hashed in full. Each step passes its duplicate
keys to the next scan as a Bloom filter, so no text is ever shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import lower_ascii, null_to_empty
from millrace.llm.sieve import BLOOM_FILTER_WORDS, flag_possible_members
from millrace.operators.joins import lookup_join
from millrace.options import require_positive
from millrace.storage.scratch import stored

_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def _refine_candidates(df: DataFrame, key: Column, sieve_words: int) -> DataFrame:
    """Regroup the candidates by a finer key and clear ``survives`` for rows whose key is known to be unique."""
    keyed = df.withColumn("key", F.when(F.col("survives"), key))
    duplicate_keys = (
        keyed.filter("survives")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    return flag_possible_members(
        keyed, stored(duplicate_keys), "key", "survives", sieve_words
    )


def fingerprint_candidates(
    df: DataFrame, prefix_chars: int, sieve_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Replace ``text`` with a ``fingerprint``, which is null if the length or prefix proves the text unique."""
    length = F.octet_length("text")
    prefix = lower_ascii(F.substring("text", 1, prefix_chars))
    df = df.withColumn("survives", F.lit(True))
    for key in (length, F.xxhash64(length, prefix)):
        df = _refine_candidates(df, key, sieve_words)
    fingerprint = F.when(
        F.col("survives"), F.unhex(F.sha2(lower_ascii(F.col("text")), 256))
    )
    return df.withColumn("fingerprint", fingerprint).drop("text", "key", "survives")


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    prefix_chars: int = 128,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for every row.

    Texts are compared after lowercasing A-Z, with null treated as empty. The largest id in each duplicate
    group is kept. A null id is kept only if every id in the group is null. Repeated rows all count toward
    ``group_size`` and get the same result. Other columns are ignored regardless of name, and empty input
    gives empty output. ``prefix_chars`` and ``sieve_words`` (the Bloom filter size) affect only performance.
    """
    require_positive(prefix_chars=prefix_chars, sieve_words=sieve_words)
    carry = [name for name in carry if name.lower() not in _RESULT_COLUMNS]
    df = docs.select(
        F.struct("doc_id", *carry).alias("row"), null_to_empty().alias("text")
    )
    df = stored(fingerprint_candidates(df, prefix_chars, sieve_words))

    doc_id = F.col("row.doc_id")
    candidates = df.filter("fingerprint IS NOT NULL")
    groups = candidates.groupBy("fingerprint").agg(
        F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_docs = df.filter("fingerprint IS NULL").withColumns(
        {"keep_id": doc_id, "group_size": F.lit(1)}
    )
    result = lookup_join(candidates, groups, ["fingerprint"]).unionByName(unique_docs)
    is_kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    return result.select(
        doc_id,
        "keep_id",
        "group_size",
        is_kept,
        *(F.col("row")[name].alias(name) for name in carry)
    )
