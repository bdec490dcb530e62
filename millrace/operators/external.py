"""Pipe rows through a user-supplied command on the executors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAB_SEPARATED = r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t'"


def script_transform(
    df: DataFrame, command: str, output_columns: Sequence[str]
) -> DataFrame:
    """Pipe each partition through a shell command and parse its output lines into string columns.

    Rows are serialized as tab-separated lines with ``\\N`` for null; line breaks inside a value become
    spaces. The command must exist on every executor, and the job fails if the command fails.
    """
    input_columns = [f"in_{position}" for position in range(len(df.columns))]
    fields = df.toDF(*input_columns).withColumns(
        {
            name: F.regexp_replace(F.col(name).cast("string"), r"[\r\n]", " ")
            for name in input_columns
        }
    )
    output_schema = ", ".join(
        f"out_{position} string" for position in range(len(output_columns))
    )
    query = (
        f"SELECT TRANSFORM ({', '.join(input_columns)}) {_TAB_SEPARATED} "
        f"USING {{command}} AS ({output_schema}) {_TAB_SEPARATED} FROM {{fields}}"
    )
    return df.sparkSession.sql(query, command=command, fields=fields).toDF(
        *output_columns
    )
