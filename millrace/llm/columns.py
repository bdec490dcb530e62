"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build a join key from the id and text hash, which distinguishes documents with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left join the array column ``name`` from ``findings``, keyed by ``doc``, defaulting to an empty array."""
    key, right_key, result_col = (
        unique_column_name(docs, prefix) for prefix in ("doc", "owner", "found")
    )
    lookup = findings.select(
        F.col("doc").alias(right_key), F.col(name).alias(result_col)
    )
    # Compute the key before the join so that text is shuffled only if it is used downstream.
    joined = docs.withColumn(key, document_key()).join(
        lookup.hint("merge"), F.col(key) == F.col(right_key), "left"
    )
    return joined.withColumn(name, F.coalesce(result_col, F.array())).drop(
        key, right_key, result_col
    )
