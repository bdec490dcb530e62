"""Deduplicate runs of consecutive lines using only built-in Spark functions, keeping the first occurrence.

Documents are encoded as sequences of line ids. A unique line cannot be part of a repeated run, so it
acts as a sequence boundary. A suffix array over the remaining lines gives the first occurrence of
each run and the match length of each later duplicate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import join_findings, document_key, unique_column_name
from millrace.llm.suffix_array import find_repeated_substrings
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_global_row_number
from millrace.options import require_positive
from millrace.storage.scratch import stored

MIN_RUN_CHARS = 20

_DIGEST_BYTES = 16


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(document_key().alias("doc"), "text")
    lines = lines.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    digest = F.substring(F.unhex(F.sha2("line", 256)), 1, _DIGEST_BYTES).alias("digest")
    lines = stored(
        lines.select("doc", "line_no", digest, (F.length("line") + 1).alias("chars"))
    )
    duplicate_digests = (
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return (
        lookup_join(lines, duplicate_digests, ["digest"], "left_semi")
        .repartition("doc")
        .distinct()
    )


def _line_sequences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Build sequences of consecutive repeated lines in corpus order, using each line's first position as its id."""
    doc_window = Window.partitionBy("doc").orderBy("line_no")
    sequence_window = Window.partitionBy("doc", "stretch")
    min_run_window = sequence_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    lines = _find_repeated_lines(docs).select(
        "*",
        (F.col("line_no") - F.row_number().over(doc_window)).alias("stretch"),
        (F.sum("chars").over(doc_window) - F.col("chars")).alias("offset"),
    )
    lines = lines.select(
        "doc",
        "line_no",
        "digest",
        F.count("*").over(sequence_window).alias("length"),
        (F.max("line_no").over(sequence_window) - F.col("line_no") + 1).alias(
            "remaining"
        ),
        F.when(
            F.sum("chars").over(min_run_window) >= min_chars,
            F.count("*").over(min_run_window),
        ).alias("need"),
    )
    lines = with_global_row_number(
        stored(lines),
        [F.asc_nulls_last("doc.doc_id"), "doc.text_hash", "line_no"],
        "at",
    )
    line_ids = lines.groupBy("digest").agg(F.min("at").alias("symbol"))
    return stored(lookup_join(lines, line_ids, ["digest"]).drop("digest"))


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return maximal duplicate runs as ``doc``, ``start_line``, ``end_line``, ``first_doc_id`` and ``first_line``.

    A duplicate run starts with the fewest lines that total at least ``min_chars`` characters, including
    newlines, and that occur earlier in the corpus. It extends for as long as it matches their first
    occurrence. Line numbers are zero-based and ``end_line`` is exclusive. Runs may overlap, but none
    is fully contained in another.
    """
    require_positive(min_chars=min_chars)
    lines = _line_sequences(docs, min_chars)
    source_lines = lines.select(
        F.col("at").alias("first"),
        F.col("doc.doc_id").alias("first_doc_id"),
        F.col("line_no").alias("first_line"),
    )
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start_line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        find_repeated_substrings(lines)
        .join(lines.select("at", "doc", F.col("line_no").alias("start_line")), "at")
        .withColumn("end_line", (F.col("start_line") + F.col("shared")).cast("int"))
        .withColumn("covered", F.max("end_line").over(preceding_window))
        .filter("covered IS NULL OR end_line > covered")
        .join(source_lines, "first")
        .select("doc", "start_line", "end_line", "first_doc_id", "first_line")
    )


def remove_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove runs found by ``find_repeated_runs`` from ``text`` and add ``removed_runs`` and ``n_lines_removed``.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by ``doc_id`` (nulls
    last), then text hash, then line number. Rows with the same id and text are treated as one
    document and get the same result. Null text stays null, and text with all its lines removed
    becomes empty. Existing ``removed_runs`` and ``n_lines_removed`` columns are overwritten; all
    rows and other columns are preserved.
    """
    runs = find_repeated_runs(docs, min_chars)
    sorted_runs = F.sort_array(F.collect_list(F.struct(*runs.columns[1:])))
    docs = join_findings(
        docs,
        stored(runs.groupBy("doc").agg(sorted_runs.alias("removed_runs"))),
        "removed_runs",
    )

    lines_col = unique_column_name(docs, "lines")
    retained_col = unique_column_name(docs, "kept")
    retained_slices = F.zip_with(
        F.array_prepend("removed_runs.end_line", 0),
        F.array_append("removed_runs.start_line", F.array_size(lines_col)),
        lambda start, end: F.slice(
            lines_col, start + 1, F.greatest(end - start, F.lit(0))
        ),
    )
    n_removed = F.coalesce(
        F.array_size(lines_col) - F.array_size(retained_col), F.lit(0)
    ).cast("long")
    return (
        docs.withColumn(lines_col, F.split("text", "\n"))
        .withColumn(retained_col, F.flatten(retained_slices))
        .withColumns(
            {
                "text": F.when(F.isnotnull("text"), F.concat_ws("\n", retained_col)),
                "n_lines_removed": n_removed,
            }
        )
        .drop(lines_col, retained_col)
    )
