"""Expressions for numeric scalars and vectors (numeric arrays)."""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark compiles unrolled expressions but interprets higher-order array functions. Up to this many
# elements, unrolling is several times faster; beyond that, the generated code grows too large.
MAX_UNROLLED_WIDTH = 64


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def is_finite_vector(vector: Column, width: int | Column) -> Column:
    """Check that a vector has exactly ``width`` elements, none of them null, NaN or infinite."""
    # NaN sorts above infinity, and array_contains returns null if the array has a null and no match.
    all_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return (F.size(vector) == width) & all_finite


def array_sql(values: ArrayLike, element_type: str = "double") -> str:
    """Return SQL for a constant array of any depth, which the optimizer folds into a single literal."""
    array = np.asarray(values)
    data_type = "array<" * array.ndim + element_type + ">" * array.ndim
    return f"from_json('{json.dumps(array.tolist())}', '{data_type}')"


def array_of(
    length: int | str, element_sql: Callable[[str], str], index_name: str = "i"
) -> str:
    """Return SQL for an array whose elements are a function of their zero-based index."""
    if isinstance(length, int) and 0 < length <= MAX_UNROLLED_WIDTH:
        return f"array({', '.join(element_sql(str(position)) for position in range(length))})"
    return f"transform(array_repeat(0, {length}), (_{index_name}, {index_name}) -> {element_sql(index_name)})"


def dot(left: str, right: str, width: int) -> Column:
    """Return the dot product of two vector columns of a known width."""
    if 0 < width <= MAX_UNROLLED_WIDTH:
        return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(width)))
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, p) -> s + p)"
    )


def weighted_sum(vector: str, weights: Sequence[float]) -> Column:
    """Return the dot product of a vector column and constant weights."""
    if 0 < len(weights) <= MAX_UNROLLED_WIDTH:
        terms = (
            f"{vector}[{i}] * double('{json.dumps(float(w))}')"
            for i, w in enumerate(weights)
        )
        return F.expr(" + ".join(terms))
    return dot(vector, array_sql(weights), len(weights))
