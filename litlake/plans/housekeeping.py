"""Keeping the lake quick to read as runs pile up, without changing what
readers see.

Of each landed table the newest copies stay in Bronze. Older ones go to an
archive database, where each is a table of its own under its landing time. Their
files stay where they were written, so a stop at any point loses nothing and
whoever still reads an old copy can finish. The small files of a stream's
batches are merged; readers take merged batches from there, and only later ones
one by one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from litlake import schemas
from litlake.sources.lake import point_table
from litlake.sources.tables import complete_snapshots
from litlake.streaming import sinks
from litlake.streaming.corrections import CorrectionsFolders, landed_events

REPORT_SCHEMA = "tabela string, linhas bigint, copias int, arquivadas int, arquivos_antes bigint, arquivos_depois bigint"


def archive_name(table: str, run_id: str) -> str:
    """Name of an archived copy: the table's and the time of its landing."""
    return re.sub(r"\W", "_", f"{table}_{run_id}").lower()


def archive_copies(spark: SparkSession, bronze_root: str, table: str, keep: int = 1, archive: str = "bronze_archive") -> tuple[str, int, int]:
    """Register all but the ``keep`` newest copies of a landed table in the
    archive database. Returns the folder of the newest copy, the copies left in
    Bronze and those in the archive."""
    if keep < 1:
        raise ValueError("at least one copy must stay")
    folder = f"{bronze_root.rstrip('/')}/{table}"
    copies = complete_snapshots(spark, folder)
    if not copies:
        raise FileNotFoundError(f"no landed copy of {table} in {folder}")
    for run_id in copies[:-keep]:
        name = f"{archive}.{archive_name(table, run_id)}"
        if not spark.catalog.tableExists(name):
            point_table(spark, name, f"{folder}/{run_id}")
    return f"{folder}/{copies[-1]}", len(copies[-keep:]), len(copies[:-keep])


def tidy(
    spark: SparkSession, bronze_root: str, corrections: CorrectionsFolders, tables: list[str] | None = None,
    keep: int = 1, archive: str = "bronze_archive",
) -> DataFrame:
    """Archive old Bronze copies and merge the landed corrections' small files.

    One row per table: the rows that a reader gets afterwards, copies left in
    Bronze and in the archive, and the data files a reader opens before and
    after. Running it again changes nothing until something new has landed."""
    report = []
    for table in tables or schemas.BRONZE_SOURCES:
        newest, left, archived = archive_copies(spark, bronze_root, table, keep, archive)
        rows = spark.read.parquet(newest)
        files = len(rows.inputFiles())
        report.append((table, rows.count(), left, archived, files, files))
    before = len(landed_events(spark, corrections).inputFiles())
    sinks.merge_batches(spark, corrections.landed, schemas.BRONZE["retificacoes"])
    events = landed_events(spark, corrections)
    report.append(("retificacoes", events.count(), 1, 0, before, len(events.inputFiles())))
    return spark.createDataFrame(report, REPORT_SCHEMA)
