"""Helpers for running Python kernels over text in slices sized independently of Spark's batch settings."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.columns import null_to_empty, unique_column_name

SLICE_BYTES = 2 << 20

# Maps the input columns of a slice to its output columns.
Kernel = Callable[..., Sequence]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of rows that differ from the previous row in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield slices of whole rows with about ``slice_bytes`` of text. The text must be the first column."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch.column(0)).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            [*run_starts(byte_offsets // slice_bytes), batch.num_rows]
        ):
            yield batch.slice(start, end - start).columns


def map_texts(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: str | Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel(texts, *inputs)`` to each slice and return its rows. Null text is passed as empty."""
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _slices(batches, slice_bytes):
            yield record_batch(kernel(*columns), output_schema)

    return df.select(null_to_empty().alias("text"), *inputs).mapInArrow(
        apply_kernel, schema
    )


def annotate(
    df: DataFrame, kernel_factory: Callable[[], Kernel], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same names.

    Each task calls ``kernel_factory`` once to create its ``kernel(texts, *inputs)``, which returns one
    result per row. Null text is passed as empty. The other columns never leave the JVM.
    """
    output_schema = arrow_schema(schema)

    @F.arrow_udf(f"struct<{schema}>")
    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for columns in _slices(
            map(pa.RecordBatch.from_struct_array, structs), SLICE_BYTES
        ):
            yield record_batch(kernel(*columns), output_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    annotation = compute.asNondeterministic()(
        F.struct(null_to_empty().alias("text"), *inputs)
    )
    struct_col = unique_column_name(df, "annotation")
    fields = {name: F.col(struct_col)[name] for name in output_schema.names}
    return df.withColumn(struct_col, annotation).withColumns(fields).drop(struct_col)
