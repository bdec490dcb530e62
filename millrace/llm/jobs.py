"""Jobs that run each corpus operator on a directory of tables and return one report row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import encode_documents
from millrace.llm.columns import in_fold, lower_ascii, null_to_empty
from millrace.llm.decontamination import flag_contaminated
from millrace.llm.exact_dedup import find_exact_duplicates
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.language_model import fit_language_model
from millrace.llm.line_dedup import MIN_RUN_CHARS, remove_repeated_runs
from millrace.llm.minhash import MinHash
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.pii import find_personal_data
from millrace.llm.tables import read_table
from millrace.llm.token_counts import count_tokens
from millrace.llm.vocabulary import load_ranks

# PII types that are detected without a context keyword. The report includes a count for each.
BASE_KINDS = ("email", "ip", "card", "phone")


def line_dedup(
    spark: SparkSession, data_dir: str, min_chars: int = MIN_RUN_CHARS
) -> DataFrame:
    """Remove duplicate runs of lines from each document and report where each run first occurred."""
    deduplicated = remove_repeated_runs(
        read_table(spark, data_dir, "documents"), min_chars
    )
    return deduplicated.select("doc_id", "text", "n_lines_removed", "removed_runs")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    profiles = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after PII redaction."""
    docs = find_personal_data(read_table(spark, data_dir, "documents"))
    return count_tokens(docs, load_ranks(rank_file), edits=F.col("redactions")).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.size("redactions").cast("long").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text hash and which of its exact duplicates is retained."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(lower_ascii(null_to_empty()), 256))
    return find_exact_duplicates(docs, carry=["text_sha256"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts and spans, with spans formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, returning hashes of the token ids and decoded bytes."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), load_ranks(rank_file), decode=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability using a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out), model_dir)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the overlaps."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("long").alias("n_items"),
        "overlaps",
    )


def near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words, percent)
    )
