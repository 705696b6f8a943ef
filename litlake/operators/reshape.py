"""Reshaping: wide prefixed columns to rows, and unions by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_prefixed(
    df: DataFrame,
    prefix: str,
    key_column: str,
    value_column: str,
) -> DataFrame:
    """Turn every column named ``<prefix><year>`` into rows.

    Each input row gives one row per matching column; NULL cells are kept
    (``DataFrame.unpivot`` does not drop them, unlike SQL UNPIVOT). The year
    suffix becomes an int column. Runs as a single Expand: no shuffle.
    """
    wide = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    ids = [c for c in df.columns if c not in wide]
    if not wide:
        return df.select(*ids, F.lit(None).cast("int").alias(key_column),
                         F.lit(None).cast("double").alias(value_column)).limit(0)
    long = df.unpivot(ids, wide, "_column", value_column)
    year = F.substring(F.col("_column"), len(prefix) + 1, 16).try_cast("int")
    return long.select(*ids, year.alias(key_column), F.col(value_column)).select(
        *ids, key_column, value_column
    )


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
