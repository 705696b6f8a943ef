"""Key-set operators: orphans, coverage, difference, period pairs, surplus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key matches no parent key. A NULL child key never
    matches, so it is an orphan. Written as a left anti join, which Spark
    does not derive from LEFT JOIN ... IS NULL by itself."""
    parent_keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(parent_keys.distinct(), child[key] == F.col("_parent_key"), "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Number of child rows (repeats counted) whose key matches no parent
    key; NULL keys count as orphans. One row, column ``observado``.

    The child is first reduced to one row per key with its row count
    (partial aggregation, so a key holding a large share of the rows is
    collapsed on the map side); only distinct keys meet the parent in the
    anti join, and only keys ever cross the shuffle."""
    per_key = child.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("_n"))
    parent_keys = parent.select(F.col(key).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    missing = per_key.join(parent_keys, F.col("_k") == F.col("_p"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("observado"))


def key_coverage(a: DataFrame, b: DataFrame, key: str, universe: int) -> DataFrame:
    """Sizes of two distinct non-NULL key sets, their differences and the
    part of a universe neither covers. One shuffle on the key."""
    tagged = a.select(F.col(key).alias("k"), F.lit(True).alias("in_a"), F.lit(False).alias("in_b")).unionByName(
        b.select(F.col(key).alias("k"), F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    )
    per_key = (
        tagged.where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.bool_or("in_a").alias("in_a"), F.bool_or("in_b").alias("in_b"))
    )
    return per_key.agg(
        F.count_if("in_a").alias("com_resultado"),
        F.count_if("in_b").alias("com_meta"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("so_resultado"),
        F.count_if(F.col("in_b") & ~F.col("in_a")).alias("so_meta"),
        (F.lit(universe) - F.count("*")).cast("bigint").alias("nenhum"),
    )


def key_difference(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of ``left`` absent from ``right``, sorted."""
    keys = left.select(key).where(F.col(key).isNotNull())
    return keys.join(right.select(key).where(F.col(key).isNotNull()), key, "left_anti").distinct().orderBy(key)


def period_pair(
    df: DataFrame, key: str, period: str, value: str, first, second, first_name: str, second_name: str
) -> DataFrame:
    """Pair two periods' values per key, keeping keys that have both.

    One conditional aggregate instead of a self-join: a single shuffle on
    the key, and periods are told apart by row presence, not by value, so a
    NULL value in a present period still counts as present."""
    return (
        df.where(F.col(period).isin(first, second) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(F.when(F.col(period) == first, F.col(value))).alias(first_name),
            F.max(F.when(F.col(period) == second, F.col(value))).alias(second_name),
            F.count_if(F.col(period) == first).alias("_n_first"),
            F.count_if(F.col(period) == second).alias("_n_second"),
        )
        .where((F.col("_n_first") > 0) & (F.col("_n_second") > 0))
        .drop("_n_first", "_n_second")
    )


def _surplus(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and their difference.

    Where rows hardly repeat, hash aggregates would hold almost every row of a
    task in memory. Rows are sorted instead, and the first of each kind is counted.
    The first column should be a hash, which settles most comparisons."""
    same = Window.partitionBy(*df.columns).orderBy(df.columns[0])
    return df.select(F.row_number().over(same).alias("_vez")).agg(
        F.count("*").alias("linhas"), F.count_if(F.col("_vez") == 1).alias("distintas"),
    ).withColumn("excedentes", F.col("linhas") - F.col("distintas"))


def surplus_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct key tuples (NULL equal to NULL) and their difference."""
    return _surplus(df.select(F.xxhash64(*keys).alias("_hash"), *keys))


def surplus_copies(df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows (NULL equal to NULL, NaN to NaN) and their
    difference. Two 64-bit hashes stand for a row, so that wide tables need no
    more memory or shuffle than narrow ones."""
    columns = [F.col(c) for c in df.columns]
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    missing = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return _surplus(df.select(F.xxhash64(missing, *columns).alias("_hash"), F.xxhash64(F.lit(1), missing, *columns).alias("_other")))


def rows_in_repeated_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Total rows belonging to a key group of more than one row; rows whose
    key columns are all NULL are skipped. Partial aggregation per key keeps a
    hot key from reaching one task whole."""
    all_null = F.lit(True)
    for k in keys:
        all_null = all_null & F.col(k).isNull()
    groups = df.where(~all_null).groupBy(*keys).count()
    return groups.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("repetidas"))
