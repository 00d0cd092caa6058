"""Producer export files read directly as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Header CSV files with every cell as a string.

    Double quotes quote cells and escape themselves; empty cells stay ''
    rather than NULL; a byte-order mark before the first header name is
    dropped.  ``multiline`` allows quoted newlines at the cost of splitting
    files only at file boundaries.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .csv(path)
    )
    renamed = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
    return renamed.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in renamed.columns])
