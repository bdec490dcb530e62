"""Streaming sources for input tables, text files and synthetic load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from millrace.functions.draws import Draws
from millrace.options import require_choice, require_positive
from millrace.sources.tables import SCHEMAS
from millrace.storage.filesystem import escape_glob

# Split a large backlog into micro-batches of this size, so a failure reprocesses only one batch.
MAX_BATCH_BYTES = 64 << 30


def _create_file_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream with its declared schema, including any files added later."""
    require_choice("table", table_name, SCHEMAS)
    # The file source requires a directory or a glob. The braces make single-file tables work too.
    path_glob = f"{escape_glob(data_dir)}/{{{table_name}.parquet}}"
    return (
        _create_file_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(path_glob)
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read text files arriving in a directory as a stream with a single ``line`` column."""
    return _create_file_reader(spark, files_per_batch).text(input_dir).toDF("line")


def generate_pair_stream(
    spark: SparkSession,
    batch_rows: int,
    n_keys: int = 100_000,
    n_values: int = 1_000_000,
    stream_no: int = 1,
    seed: int = 5,
    batch_seconds: int = 2,
    steady: bool = False,
) -> DataFrame:
    """Generate an unbounded stream of uniform random key-value pairs, indexed by ``batch_no`` and ``row_no``.

    By default the stream is unthrottled: each micro-batch has exactly ``batch_rows`` pairs and
    advances ``arrived_at`` by ``batch_seconds``. If ``steady`` is set, the same pairs are emitted
    at a fixed wall-clock rate of ``batch_rows`` per second.
    """
    require_positive(batch_rows=batch_rows, n_keys=n_keys, n_values=n_values)
    if steady:
        reader = spark.readStream.format("rate").option("rowsPerSecond", batch_rows)
    else:
        reader = spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=batch_rows, advanceMillisPerBatch=batch_seconds * 1000
        )
    rate_df = reader.option("numPartitions", 1 + batch_rows // 250_000).load()
    rng = Draws(seed).child(f"stream {stream_no}")
    return rate_df.select(
        F.col("value").alias("record_id"),
        F.col("timestamp").alias("arrived_at"),
        F.expr(f"int(value div {batch_rows})").alias("batch_no"),
        F.expr(f"value % {batch_rows}").alias("row_no"),
        F.expr(f"string({rng.integer(n_keys, 'key', 'value')})").alias("rec_key"),
        F.expr(f"string({rng.integer(n_values, 'value', 'value')})").alias("rec_value"),
    )
