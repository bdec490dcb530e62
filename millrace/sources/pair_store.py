"""A write-once key-value store backed by deflate-compressed, tab-separated text files."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import to_int
from millrace.storage import filesystem

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _serialize_pairs(pairs: DataFrame) -> DataFrame:
    valid_pairs = pairs.filter(~F.concat("rec_key", "rec_value").rlike(r"[\t\r\n]"))
    # Readers strip a file's leading byte order mark, so add another if the first key starts with one.
    is_first_row = F.expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    bom_prefix = F.when(
        is_first_row & F.col("rec_key").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    return valid_pairs.select(
        F.concat(bom_prefix.otherwise(""), "rec_key", F.lit("\t"), "rec_value")
    )


def read_pair_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored pairs as strings, and also as 32-bit integers where they can be parsed."""
    fields = F.split("value", "\t", 2)
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .select(F.get(fields, 0).alias("rec_key"), F.get(fields, 1).alias("rec_value"))
        .withColumns(
            {
                "int_key": to_int(F.col("rec_key")),
                "int_value": to_int(F.col("rec_value")),
            }
        )
    )


def write_pairs_if_absent(pairs: DataFrame, path: str) -> DataFrame:
    """Write the pairs unless the store already contains data, then return its contents.

    Pairs containing a null, tab or line break are dropped, as the format cannot represent them.
    Files are committed atomically, so the partial output of a failed write is never reused.
    """
    spark = pairs.sparkSession
    if filesystem.list_names(spark, path):
        log.warning("Reusing the pairs already stored in %s; nothing is written", path)
    else:
        staging_path = f"{path}/_pending-{uuid.uuid4().hex}"
        _serialize_pairs(pairs).write.text(staging_path, compression="deflate")
        filesystem.rename(spark, staging_path, f"{path}/pairs")
    return read_pair_store(spark, path)
