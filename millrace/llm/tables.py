"""Schemas and reader for the corpus tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.options import require_choice

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    require_choice("table", name, SCHEMAS)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
