"""Latest row per group, top-k and share of total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str] | None = None,
) -> DataFrame:
    """Keep, per group of ``keys``, the whole row that is greatest by the
    ``order`` columns compared left to right with NULL lowest.

    Written as a ``max`` over a struct rather than ``row_number`` over a
    window: ``max`` aggregates partially on the map side, so a hot key (one
    entity with a huge number of repeated rows) is reduced before the
    shuffle instead of landing whole in one task. NULL key values group
    together, as in GROUP BY.
    """
    carry = carry or []
    payload = [c for c in order + carry if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order``. Planned as TakeOrderedAndProject:
    each partition keeps its own k best, so only k rows per partition move."""
    return df.orderBy(*order).limit(k)


def share_of_total(df: DataFrame, count_column: str, share_column: str) -> DataFrame:
    """Add each row's percent of the grand total of ``count_column``.

    Apply only after aggregating to a bounded number of rows: the empty
    window puts all rows in one partition."""
    total = F.sum(F.col(count_column)).over(Window.partitionBy())
    return df.withColumn(share_column, F.lit(100.0) * F.col(count_column) / total)


def global_rank(df: DataFrame, order: list[Column], output: str) -> DataFrame:
    """Number all rows from 1 by ``order``, which must leave no ties.

    Rows are range-partitioned and sorted within partitions, so a row's number
    is its place there plus the rows of the partitions before; no task sees them
    all. The checkpoint keeps the partitions as they are."""
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = sorted_rows.withColumn("_place", F.monotonically_increasing_id())
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("rows")).orderBy("_part").collect()
    if not counts:
        return df.withColumn(output, F.lit(None).cast("int"))
    before, starts = 0, []
    for r in counts:
        starts += [F.lit(r["_part"]), F.lit(before)]
        before += r["rows"]
    start = F.element_at(F.create_map(*starts), part)
    number = start + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn(output, number.cast("int")).drop("_place")
