"""Jobs that ingest directories of raw files into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.lines import read_lines
from millrace.sources.part_files import compute_file_sizes, import_data_sets
from millrace.storage.warehouse import Warehouse


def load_text_files(
    spark: SparkSession,
    text_dir: str,
    output_dir: str | None = None,
    table: str = "crawl",
) -> DataFrame:
    """Load a directory of text files into a table of lines with their file paths and line numbers."""
    return Warehouse(spark, output_dir).replace(table, read_lines(spark, text_dir))


def import_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    source_format: str = "text",
    data_sets: Sequence[str] = (),
    first_files: int | None = None,
) -> DataFrame:
    """Import text or SequenceFile datasets into the warehouse, and return per-file size statistics."""
    warehouse = Warehouse(spark, output_dir)
    table = f"imported_{source_format}"
    imported = import_data_sets(
        warehouse, table, source_dir, source_format, data_sets, first_files
    )
    return compute_file_sizes(imported).select(
        F.lit(source_format).alias("source_format"), "*"
    )
