"""Preprocess raw documents into token ids for training.

Each stage consumes the output of the previous one. All stages except the last return rows of the
``documents`` table and pass extra columns through unchanged. Null, empty and duplicate rows are
handled as documented by each stage's operator.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import encode_documents
from millrace.llm.columns import null_to_empty
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.line_dedup import remove_repeated_runs
from millrace.llm.minhash import MinHash
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.tables import read_table
from millrace.llm.vocabulary import load_ranks
from millrace.session import release_unused_resources
from millrace.storage.scratch import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The predicted language must be at least as likely as all alternatives combined.
MIN_LANGUAGE_SCORE = 0.5


def _with_stage_cleanup(function: Stage) -> Stage:
    """Wrap a stage to first release the shuffle files and memory held by earlier stages."""

    @wraps(function)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_unused_resources(spark)
        return function(spark, docs, sf_dir)

    return wrapper


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus a ``row`` struct that keeps the original columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


@_with_stage_cleanup
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labeled documents and drop documents in unknown languages.

    Documents without letters are dropped, and the result is empty if no document is labeled. A null
    ``lang`` is filled with the predicted language.
    """
    identified_df = identify_languages(
        _with_row_struct(docs), fit_languages(docs)
    ).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    labeled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return identified_df.select(labeled_row.alias("row")).select("row.*")


@_with_stage_cleanup
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = remove_repeated_runs(_with_row_struct(docs))
    deduped_df = deduped_df.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


@_with_stage_cleanup
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


@_with_stage_cleanup
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_stage_cleanup
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text)."""
    encoded_df = encode_documents(_with_row_struct(docs), load_ranks(), decode=True)
    tokenized_row = (
        F.col("row")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
        .withField("round_trip", F.col("decoded") == null_to_empty().cast("binary"))
    )
    return encoded_df.select(tokenized_row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
