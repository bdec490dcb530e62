"""Context managers for caching a DataFrame while it is reused."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from millrace.options import require_choice

# Partitions that do not fit in memory spill to disk instead of being recomputed on each use.
STORAGE_LEVELS = {
    "memory": StorageLevel.MEMORY_AND_DISK_DESER,
    "disk": StorageLevel.DISK_ONLY,
}


class CacheStats(NamedTuple):
    rows: DataFrame
    n_rows: int


@contextmanager
def cached(rows: DataFrame, level: str = "memory") -> Iterator[DataFrame]:
    """Lazily persist a DataFrame and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed. A DataFrame that the
    caller has already cached is left unchanged.
    """
    require_choice("storage level", level, STORAGE_LEVELS)
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(STORAGE_LEVELS[level])
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def materialized(rows: DataFrame, level: str = "memory") -> Iterator[CacheStats]:
    """Like ``cached``, but eagerly materialize and count the rows on entry."""
    with cached(rows, level):
        yield CacheStats(rows, rows.count())
