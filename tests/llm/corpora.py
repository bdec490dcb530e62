"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import arrow_schema
from millrace.llm.tables import SCHEMAS
from millrace.session import create_small_dataframe

SYLLABLES = {
    "northern": ["th", "ing", "er", "wh", "ly", "st", "ou", "ed"],
    "southern": ["ción", "ñe", "ado", "lla", "que", "os", "í", "rra"],
    "eastern": ["ско", "ни", "ва", "ть", "ло", "ен", "при", "да"],
}


def words(count: int, seed: int, language: str = "northern") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "northern") -> str:
    return " ".join(words(count, seed, language))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with generated placeholders."""
    positions = set(positions)
    return " ".join(
        f"new{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


LONG_TEXT = "\n".join(generate_text(200, seed) for seed in range(10_000, 11_500))

# Null and empty texts, a multi-megabyte text, null and extreme IDs, a duplicate row and a duplicate ID.
EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r\x0b\x0c"),
    (904, LONG_TEXT),
    (905, "A row that is there twice, word for word."),
    (905, "A row that is there twice, word for word."),
    (906, "One of two texts under the same id."),
    (906, "\x00 Ünïcödé 😀 and a second text"),
    (None, "A text without an id of its own."),
    (None, None),
    (-(2**62), "x"),
    (2**63 - 1, "12345 !!!"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with each extra column set to 'extra'."""
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    return docs.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        schema = arrow_schema(SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
