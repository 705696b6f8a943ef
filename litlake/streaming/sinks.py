"""Idempotent per-batch output for ``foreachBatch``.

Each micro-batch is written to a new folder below ``lote-<batch id>`` and
counts as written only once Spark's commit marker stands in it. A replayed
batch that finds a complete copy writes nothing; what a crashed attempt left
behind has no marker and is never read. So the output holds every batch
exactly once, on file systems without atomic moves as well.

What later batches must read again can be merged in tiers, so that the folders
a batch looks into grow with the logarithm of their number only. The output
itself can be merged as well, for readers of the whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from litlake.session import new_run_id
from litlake.sources.lake import write_snapshot
from litlake.sources.tables import folder_bytes, latest_snapshot, list_folders

BATCH_COLUMN = "lote"
#: Batches that are merged into one folder, and such folders into one again.
MERGE = 20
#: Size of the files that merged output is written in.
FILE_BYTES = 128 * 1024 * 1024


def _batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}-{batch_id:010d}"


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch's rows once; returns False when the batch was
    already written by an earlier attempt."""
    own = _batch_folder(folder, batch_id)
    if latest_snapshot(df.sparkSession, own):
        return False
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    write_snapshot(rows, f"{own}/{new_run_id()}", partition_by=partition_by)
    return True


def batch_paths(spark: SparkSession, folder: str, after: int = -1, before: int | None = None) -> dict[int, str]:
    """Folders of the complete batches between two ids, both left out."""
    found = {}
    for name in list_folders(spark, folder):
        batch_id = int(name.rpartition("-")[2])
        if batch_id > after and (before is None or batch_id < before):
            path = latest_snapshot(spark, f"{folder.rstrip('/')}/{name}")
            if path:
                found[batch_id] = path
    return found


def read_paths(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The rows of some folders, none giving an empty table."""
    schema = StructType([*schema.fields]).add(BATCH_COLUMN, LongType())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, folder: str, schema: StructType, after: int = -1) -> DataFrame:
    """All rows written so far, or those of batches after one."""
    return read_paths(spark, [*batch_paths(spark, folder, after).values()], schema)


def _merged(folder: str) -> str:
    return f"{folder.rstrip('/')}-unidos"


def merged_paths(spark: SparkSession, folder: str) -> tuple[list[str], int]:
    """Folders of merged batches, and the first batch that is not in them. Each
    is named for its first and last batch, and the next one starts where it ends,
    so of two merges that ran at the same time only one is read."""
    ends: dict[int, list[int]] = {}
    for name in list_folders(spark, _merged(folder)):
        first, last = map(int, name.split("-"))
        ends.setdefault(first, []).append(last)
    found, first = [], 0
    while first in ends:
        for last in sorted(ends[first], reverse=True):
            path = latest_snapshot(spark, f"{_merged(folder)}/{first:010d}-{last:010d}")
            if path:
                found.append(path)
                first = last + 1
                break
        else:
            break
    return found, first


def read_merged(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows written so far, from merged batches as far as there are any."""
    merged, first = merged_paths(spark, folder)
    return read_paths(spark, [*merged, *batch_paths(spark, folder, first - 1).values()], schema)


def merge_batches(spark: SparkSession, folder: str, schema: StructType) -> bool:
    """Write the batches since the last merge together, in few files. The single
    batches stay, so that a replayed one is still known; returns False when there
    is nothing to merge."""
    _, first = merged_paths(spark, folder)
    batches = batch_paths(spark, folder, first - 1)
    if len(batches) < 2:
        return False
    files = math.ceil(sum(folder_bytes(spark, path) for path in batches.values()) / FILE_BYTES)
    rows = read_paths(spark, [*batches.values()], schema).coalesce(max(1, files))
    write_snapshot(rows, f"{_merged(folder)}/{first:010d}-{max(batches):010d}/{new_run_id()}")
    return True


def _tier(folder: str, level: int) -> str:
    return f"{folder.rstrip('/')}-{level}" if level else folder


def history_paths(spark: SparkSession, folder: str, before: int) -> list[str]:
    """Folders that together hold every batch before one: merged ones as far as
    there are any, then single ones. No folder of all batches is listed."""
    found, first, level = [], 0, 0
    while MERGE ** (level + 1) <= before:
        level += 1
    while first < before:
        end = first + MERGE**level
        path = latest_snapshot(spark, _batch_folder(_tier(folder, level), end - 1)) if end <= before else None
        if path:
            found.append(path)
        if path or not level:  # a batch may have left nothing
            first = end
        else:
            level -= 1
    return found


def write_history(
    df: DataFrame, folder: str, batch_id: int, schema: StructType, reduce: Callable[[DataFrame], DataFrame],
    partition_by: list[str] | None = None,
) -> None:
    """Write one batch's rows for later batches to read, and merge the last
    MERGE folders of a tier when they are full. ``reduce`` drops rows that
    others of the same folders replace; it sees each row's batch."""
    spark = df.sparkSession
    write_batch(df, folder, batch_id, partition_by)
    level = 1
    while (batch_id + 1) % MERGE**level == 0:
        step = MERGE ** (level - 1)
        ends = range(batch_id + step - MERGE**level, batch_id + 1, step)
        paths = [latest_snapshot(spark, _batch_folder(_tier(folder, level - 1), end)) for end in ends]
        merged = reduce(read_paths(spark, [path for path in paths if path], schema))
        write_batch(merged.select(*schema.fieldNames()), _tier(folder, level), batch_id, partition_by)
        level += 1
