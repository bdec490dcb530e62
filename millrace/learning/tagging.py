"""MLlib vectors and the column metadata that marks their features as nominal or numeric.

A feature's arity is its number of categories if it is nominal, or 0 if it is numeric.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.functions.numeric import array_sql, is_finite
from millrace.session import create_small_dataframe


def validate_class_count(n_classes: int) -> None:
    if n_classes < 0 or n_classes == 1:
        raise ValueError(
            f"the class count is 0 for regression, or at least 2; not {n_classes}"
        )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending, zero-based indices.

    Spark has no SQL constructor for sparse vectors. Parsing the serialized form avoids a Python call per row.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def vector_with_metadata(
    values: Column, arities: Sequence[int], output_col: str = "inputs"
) -> Column:
    """Convert an array of doubles to a vector whose metadata identifies nominal features for tree learners."""
    attributes = {
        "nominal": [
            {"idx": i, "num_vals": arity} for i, arity in enumerate(arities) if arity
        ],
        "numeric": [{"idx": i} for i, arity in enumerate(arities) if not arity],
    }
    ml_attr = {
        "attrs": {k: v for k, v in attributes.items() if v},
        "num_attrs": len(arities),
    }
    return array_to_vector(values).alias(output_col, metadata={"ml_attr": ml_attr})


def with_label_metadata(
    examples: DataFrame, label_col: str, n_classes: int
) -> DataFrame:
    """Mark the label column as nominal with ``n_classes`` classes, or as numeric if ``n_classes`` is 0."""
    validate_class_count(n_classes)
    ml_attr = (
        {"type": "nominal", "num_vals": n_classes} if n_classes else {"type": "numeric"}
    )
    return examples.withMetadata(label_col, {"ml_attr": ml_attr})


def read_arities(examples: DataFrame, features_col: str = "inputs") -> list[int]:
    ml_attr = examples.schema[features_col].metadata["ml_attr"]
    nominal_arities = {
        attr["idx"]: attr["num_vals"] for attr in ml_attr["attrs"].get("nominal", [])
    }
    return [
        nominal_arities.get(position, 0) for position in range(ml_attr["num_attrs"])
    ]


def validate_against_metadata(
    examples: DataFrame, values: Column, arities: Sequence[int]
) -> DataFrame:
    """Report each feature's type, arity and counts of valid and invalid values.

    Nominal values must be category indices within range. Numeric values must be finite.
    """
    value = F.col("value")
    arity = F.expr(f"{array_sql(arities, 'int')}[position]")
    is_valid_category = (value >= 0) & (value < arity) & (value == F.rint(value))
    n_valid = F.count_if(
        F.when(arity > 0, is_valid_category).otherwise(is_finite(value))
    )
    counts = (
        examples.select(F.posexplode(values).alias("position", "value"))
        .groupBy("position")
        .agg(n_valid, F.count("*") - n_valid)
    )
    counts_by_position = {
        position: feature_counts for position, *feature_counts in counts.collect()
    }
    rows = (
        (
            position + 1,
            "nominal" if n else "numeric",
            n or None,
            *counts_by_position.get(position, (0, 0)),
        )
        for position, n in enumerate(arities)
    )
    schema = "input_no int, kind string, arity int, n_valid bigint, n_invalid bigint"
    return create_small_dataframe(examples.sparkSession, rows, schema)
