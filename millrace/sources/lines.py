"""Read text files and SequenceFiles as a DataFrame of ``(file_path, line_no, line)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.joins import size_aware_lookup_join
from millrace.options import require_choice
from millrace.storage import filesystem
from millrace.storage.scratch import checkpoint

_TASK_BYTES = 64 << 20


def _scan_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(
        list(map(filesystem.escape_glob, paths)), recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def _scan_sequence(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read SequenceFiles via the Hadoop input format, since Spark has no DataFrame source for them.

    Reading each ``Text`` value as a JavaBean keeps the records in the JVM. Keys are ignored.
    """
    hadoop = spark._jvm.org.apache.hadoop
    job_conf = hadoop.mapred.JobConf(spark._jsc.hadoopConfiguration())
    job_conf.setBoolean("mapreduce.input.fileinputformat.input.dir.recursive", True)
    for path in paths:
        hadoop.mapred.FileInputFormat.addInputPath(
            job_conf, hadoop.fs.Path(filesystem.escape_glob(path))
        )
    load_class = spark._jvm.java.lang.Class.forName
    text_class = load_class("org.apache.hadoop.io.Text")
    records = spark._jsc.hadoopRDD(
        job_conf,
        load_class("org.apache.hadoop.mapred.SequenceFileInputFormat"),
        load_class("org.apache.hadoop.io.Writable"),
        text_class,
        1,
    )
    lines = DataFrame(
        spark._jsparkSession.createDataFrame(records.values(), text_class), spark
    ).select(
        F.replace(F.input_file_name(), F.lit("%"), F.lit("%25")).alias("uri"),
        F.input_file_block_start().alias("split_start"),
        F.expr("string(substring(bytes, 1, length))").alias("line"),
    )
    # Hadoop creates a task for every file, however small; combine them as Spark's built-in readers do.
    total_bytes = sum(filesystem.get_size_bytes(spark, path) for path in paths)
    return lines.coalesce(
        max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)
    )


# The compression codec is inferred from the text file extension or the SequenceFile header.
FORMATS = {
    "text": _scan_text,
    "text-deflate": _scan_text,
    "sequence": _scan_sequence,
    "sequence-snappy": _scan_sequence,
}


def _relative_path(root: str, uri: Column) -> Column:
    """Return the path relative to ``root`` (the file name if it is ``root``), without a '.deflate' suffix."""
    path = F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?|\.deflate\z", "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(decoded, F.lit(len(root.rstrip("/")) + 2))
    return F.when(decoded == root, F.substring_index(decoded, "/", -1)).otherwise(
        relative_path
    )


def read_lines(
    spark: SparkSession,
    root: str,
    source_format: str = "text",
    subpaths: Sequence[str] = (),
) -> DataFrame:
    """Read one row per line from the files under ``root``, optionally restricted to ``subpaths``.

    ``file_path`` is relative to ``root``, and ``line_no`` is 1-based and consecutive. Large files
    are read by multiple tasks, each numbering its own split. Offsetting by the line counts of the
    preceding splits gives the line number within the file without sorting the lines.
    """
    require_choice("source format", source_format, FORMATS)
    raw_lines = FORMATS[source_format](
        spark, [f"{root}/{path}" for path in subpaths] or [root]
    )
    # A second scan could split the files differently, so checkpoint to give both uses the same IDs.
    lines = checkpoint(raw_lines.withColumn("scan_id", F.monotonically_increasing_id()))

    cumulative_window = Window.partitionBy("uri").orderBy("split_start")
    split_offsets = (
        lines.groupBy("uri", "split_start")
        .agg(F.max("scan_id").alias("last_id"), F.count("*").alias("n_lines"))
        .select(
            "uri",
            "split_start",
            _relative_path(filesystem.absolute_path(spark, root), F.col("uri")).alias(
                "file_path"
            ),
            (F.sum("n_lines").over(cumulative_window) - F.col("last_id")).alias(
                "shift"
            ),
        )
    )
    return size_aware_lookup_join(lines, split_offsets, ["uri", "split_start"]).select(
        "file_path", (F.col("scan_id") + F.col("shift")).alias("line_no"), "line"
    )


def in_folder(name: str) -> Column:
    """Return a predicate matching rows whose ``file_path`` is under the top-level directory ``name``."""
    return F.col("file_path").startswith(f"{name}/")


def top_level_folder() -> Column:
    return F.substring_index("file_path", "/", 1)
