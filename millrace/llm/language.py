"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's reference text. Encoding a
phrase costs about log2(reference length) bits, so the phrase count scaled by that cost estimates
the cross-entropy. The language with the lowest encoding cost is predicted.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import Kernel, annotate, get_string_buffers
from millrace.llm.suffix_automaton import ALPHABET_SIZE, CrossParser, build_automaton
from millrace.operators.ordering import top_k_per_group
from millrace.options import require_positive
from millrace.storage.scratch import checkpoint

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(ALPHABET_SIZE)],
    np.uint8,
)
# Baseline cost for text that matches no language. Prose costs 2 to 4 bits per byte in its own language.
_NOISE_BITS_PER_BYTE = 6.0
# Saving this many bits doubles a language's odds. Phrase counts are too coarse to use a value of 1.
_BITS_PER_DOUBLING = 8.0


class LanguageProfile(NamedTuple):
    label: str
    reference_bytes: int
    automaton: np.ndarray


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of ASCII non-letters to a space. Return UTF-8 bytes and offsets."""
    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    data = _LETTERS_ONLY[data]
    after_space = np.concatenate([[False], data == _SPACE])
    after_space[offsets] = False
    is_extra_space = after_space[:-1] & (data == _SPACE)
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _fit_language(passages: pa.Table) -> pa.Table:
    reference, _ = _normalize_texts(
        pa.array([" ".join(sorted(passages["passage"].to_pylist()))])
    )
    automaton = build_automaton(reference.tobytes())
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "size": [len(reference)],
            "cells": [automaton.tobytes()],
        }
    )


def _sample_per_language(
    text_hashes: DataFrame, text_counts: Mapping[str, int], sample_rows: int
) -> DataFrame:
    """Sample by hash, ranking only about twice the sample size to avoid skew from a dominant language."""
    fractions = (
        (F.lit(lang), F.lit((2 * sample_rows + 20) / count))
        for lang, count in text_counts.items()
    )
    fraction = F.create_map(*chain.from_iterable(fractions))[F.col("lang")]
    return top_k_per_group(
        text_hashes.filter(F.col("draw") <= fraction * 2.0**63),
        ["lang"],
        ["draw"],
        sample_rows,
        "place",
    )


def fit_languages(
    labelled_docs: DataFrame,
    sample_rows: int = 400,
    passage_chars: int = 500,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Build one suffix automaton per ``lang`` value from the ``text`` column.

    A language's reference text consists of one passage of ``passage_chars`` characters from each of
    up to ``sample_rows`` distinct texts. Texts and passages are selected by text hash, so row order
    and duplicates do not affect the result. Rows with no label or no letters are ignored. Every task
    loads the full model, so more than ``max_languages`` labels raises ``ValueError``.
    """
    require_positive(sample_rows=sample_rows, passage_chars=passage_chars)
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    valid_docs = valid_docs.select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    text_hashes = checkpoint(valid_docs.select("lang", "draw").distinct())
    text_counts = dict(text_hashes.groupBy("lang").count().take(max_languages + 1))
    if len(text_counts) > max_languages:
        raise ValueError(
            f"there are more languages than max_languages, which is {max_languages}"
        )
    if not text_counts:
        return []

    sampled_hashes = _sample_per_language(text_hashes, text_counts, sample_rows)
    start = (
        F.pmod("draw", F.greatest(F.length("text") - passage_chars + 1, F.lit(1))) + 1
    )
    profiles = (
        valid_docs.join(F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
        .select(
            "lang",
            F.substring("text", start.cast("int"), passage_chars).alias("passage"),
        )
        .distinct()
        .repartition(4 * len(text_counts), "lang")
        .groupBy("lang")
        .applyInArrow(_fit_language, "lang string, size long, cells binary")
    )
    return [
        LanguageProfile(lang, size, np.frombuffer(cells, np.int64))
        for lang, size, cells in sorted(profiles.collect())
    ]


def _confidence(bit_costs: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Return the top language's probability, normalized over all languages and a noise baseline."""
    all_costs = np.column_stack(
        [bit_costs, _NOISE_BITS_PER_BYTE * n_bytes + 2 * _BITS_PER_DOUBLING]
    )
    odds = np.exp2(
        (all_costs.min(axis=1, keepdims=True) - all_costs) / _BITS_PER_DOUBLING
    )
    return odds[:, :-1].max(axis=1) / odds.sum(axis=1)


def identify_languages(
    docs: DataFrame, profiles: Sequence[LanguageProfile]
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using only the full ``text``.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if ``profiles`` is empty.
    Ties resolve to the first profile. Each row, including duplicates, is classified independently.
    Existing ``lang_pred`` and ``score`` columns are overwritten; other columns are preserved.
    """
    if not profiles:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    labels = np.array([profile.label for profile in profiles], object)
    bits_per_phrase = np.log2(
        [profile.reference_bytes + ALPHABET_SIZE for profile in profiles]
    )
    automata = docs.sparkSession.sparkContext.broadcast(
        [profile.automaton for profile in profiles]
    )

    def create_kernel() -> Kernel:
        parser = CrossParser(automata.value)

        def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = _normalize_texts(texts)
            bit_costs = parser.count_phrases(data, offsets) * bits_per_phrase
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            predictions = np.where(
                has_letter, labels[bit_costs.argmin(axis=1)], UNDETERMINED
            )
            return predictions, has_letter * _confidence(bit_costs, np.diff(offsets))

        return predict

    return annotate(docs, create_kernel, "lang_pred string, score double")
