"""Parse headerless delimited text into typed DataFrames."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.functions import parsing
from millrace.options import require_choice

NULL_MARKER = r"\N"

_PARSERS = {
    "string": lambda text: F.nullif(text, F.lit(NULL_MARKER)),
    "int": parsing.to_int,
    "bigint": parsing.to_long,
    "double": parsing.to_double,
    "date": parsing.to_date,
}


def _parse_field(text: Column, field: StructField) -> Column:
    field_type = field.dataType.simpleString()
    require_choice("field type", field_type, _PARSERS)
    return _PARSERS[field_type](text).alias(field.name)


def parse_delimited(lines: DataFrame, schema: str, separator: str = ",") -> DataFrame:
    """Replace the ``line`` column with typed columns parsed according to ``schema``.

    Quoting and trimming are not supported. Missing, malformed and ``\\N`` fields become null,
    extra fields are ignored, and every input line produces a row.
    """
    fields = StructType.fromDDL(schema).fields
    split_df = lines.withColumn(
        "line", F.split("line", re.escape(separator), len(fields) + 1)
    )
    return split_df.select(
        *(name for name in lines.columns if name != "line"),
        *(
            _parse_field(F.get("line", position), field)
            for position, field in enumerate(fields)
        ),
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Read delimited text files in place as a typed DataFrame."""
    return parse_delimited(spark.read.text(path).toDF("line"), schema, separator)
