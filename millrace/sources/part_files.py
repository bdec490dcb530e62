"""Bulk import of raw data sets, each a directory of part files, into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.options import require_choice, require_positive
from millrace.session import create_small_dataframe
from millrace.sources.lines import FORMATS, read_lines, top_level_folder
from millrace.sources.tables import LINES_SCHEMA
from millrace.storage import filesystem
from millrace.storage.warehouse import Warehouse

_IMPORTED_SCHEMA = f"{LINES_SCHEMA}, data_set string"


def import_data_sets(
    warehouse: Warehouse,
    table_name: str,
    source_dir: str,
    source_format: str,
    data_sets: Sequence[str] = (),
    first_files: int | None = None,
) -> DataFrame:
    """Import the lines under ``<source_dir>/<data set>/`` into a table partitioned by data set.

    By default, all data sets are imported in full; ``first_files`` limits each to its first N
    files by name. Dynamic partition overwrite replaces a partition only once it is fully written
    and leaves the others untouched, so an interrupted or repeated import never creates duplicates.
    """
    require_choice("source format", source_format, FORMATS)
    spark = warehouse.spark
    paths = list(data_sets) or filesystem.list_names(spark, source_dir)
    if first_files is not None:
        require_positive(first_files=first_files)
        paths = [
            f"{data_set}/{name}"
            for data_set in paths
            for name in filesystem.list_names(spark, f"{source_dir}/{data_set}")[
                :first_files
            ]
        ]
    if not paths:
        return create_small_dataframe(spark, [], _IMPORTED_SCHEMA)

    lines = read_lines(spark, source_dir, source_format, paths).withColumn(
        "data_set", top_level_folder()
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("data_set").parquet(warehouse.path(table_name))
    return warehouse.read(table_name, _IMPORTED_SCHEMA)


def compute_file_sizes(lines: DataFrame) -> DataFrame:
    """Return each file's line count and size in UTF-8 bytes, excluding line terminators."""
    return lines.groupBy("file_path").agg(
        F.count("*").alias("n_lines"), F.sum(F.octet_length("line")).alias("n_bytes")
    )
