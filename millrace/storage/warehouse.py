"""Storage for job results: a root directory with one Parquet table per subdirectory."""

import hashlib
import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import create_small_dataframe
from millrace.storage import filesystem
from millrace.storage.scratch import create_scratch_dir

log = logging.getLogger(__name__)


class Warehouse:
    """Named tables and reports stored under one root directory.

    If ``root`` is omitted, they are written to a new scratch directory that is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_dir(spark)
        self._outlasts_application = bool(root)

    def path(self, name: str) -> str:
        """Return a table's directory, validating the name so it cannot resolve to the root or outside it."""
        if not re.fullmatch(r"\w[\w-]*", name):
            raise ValueError(f"{name!r} is not a valid table name")
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return filesystem.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, df.schema).select(*df.columns)

    def declare(self, name: str, schema: str) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self.replace(name, create_small_dataframe(self.spark, [], schema))

    def append(self, name: str, df: DataFrame) -> None:
        """Insert rows into an existing table. As in SQL, columns match by position, not by name."""
        view_name = (
            f"{name}_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}".replace(
                "-", "_"
            )
        )
        self.read(name).createOrReplaceTempView(view_name)
        try:
            df.write.insertInto(view_name)
        finally:
            self.spark.catalog.dropTempView(view_name)

    def publish(self, name: str, database: str) -> None:
        """Register a stored table in the session catalog so it can be queried as ``database.name``."""
        qualified_name = f"{database}.{name}"
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.refreshTable(qualified_name)
        else:
            self.spark.catalog.createTable(qualified_name, self.path(name), "parquet")

    def keep_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model for other applications. Skipped for scratch directories, which are temporary."""
        if self._outlasts_application:
            model.write().overwrite().save(self.path(name))

    def report(self, name: str, metrics: Mapping) -> None:
        """Log run metrics and save them alongside the tables as ``<name>.json``."""
        metrics_json = json.dumps(metrics)
        log.info("%s: %s", name, metrics_json)
        filesystem.write_text(
            self.spark, f"{self.path(name)}.json", metrics_json + "\n"
        )
