"""Input table schemas. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.options import require_choice

LINES_SCHEMA = "file_path string, line_no bigint, line string"

SCHEMAS = {
    "rankings": "page_url string, page_rank int, avg_duration int",
    "uservisits": (
        "source_ip string, dest_url string, visit_date string, ad_revenue double, "
        "user_agent string, country_code string, language_code string, search_word string, "
        "duration int"
    ),
    "crawl": LINES_SCHEMA,
    "import_lines": LINES_SCHEMA,
    "cluster_logs": LINES_SCHEMA,
    "kv_records": (
        "record_id bigint, stream_no int, event_time timestamp, arrived_at timestamp, "
        "rec_key string, rec_value string"
    ),
    "points": (
        "point_id bigint, fold string, binary_label double, class_label double, response double, "
        "categories array<int>, features array<double>"
    ),
    "ratings": "user_id bigint, product_id bigint, rating double, liked double, fold string",
    "similarity_edges": "src bigint, dst bigint, weight double",
    "baskets": "basket_id bigint, shopper_id bigint, bought_at timestamp, item_codes array<int>",
    "corpus_lines": "line_id bigint, doc_id bigint, line string",
    "matrix_blocks": (
        "matrix_name string, block_row bigint, block_col bigint, n_rows int, n_cols int, "
        "cells array<double>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    require_choice("table", name, SCHEMAS)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
