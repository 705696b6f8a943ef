"""Writing tables into the lake without ever deleting earlier data.

Every write goes to a fresh snapshot folder ``<table folder>/<run id>``;
the catalog table is then pointed at that snapshot. Replacing a table is
therefore a pointer move: readers see either the old or the new snapshot,
never a half-written one, and a failed or interrupted run leaves the
published table untouched. Old snapshots stay until a retention policy
removes them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


log = logging.getLogger(__name__)


def content_checksum(df: DataFrame):
    """An order-independent checksum of a frame's rows: the sum of each
    row's 64-bit hash, widened to a decimal so it cannot overflow. Equal
    tables give equal checksums however they are partitioned."""
    columns = [F.col(c) for c in df.columns]
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    missing = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return F.sum(F.xxhash64(missing, *columns).cast("decimal(38,0)"))


def write_snapshot(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    single_file: bool = False,
    partition_by: list[str] | None = None,
    with_checksum: bool = False,
) -> int | tuple[int, str]:
    """Write ``df`` to a new folder and return the number of rows written.

    The count is taken by ``observe`` during the write, so the data is not
    scanned twice. Output files follow the plan's own partitions: input
    splits for projections, adaptive-sized shuffle partitions after a
    shuffle, so no extra shuffle is added just to size files.
    ``single_file`` is for small tables (dimensions, reports) only."""
    observation = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if with_checksum:
        metrics.append(content_checksum(df).alias("checksum"))
    observed = df.observe(observation, *metrics)
    if single_file:
        observed = observed.coalesce(1)
    writer = observed.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    got = observation.get
    rows = int(got.get("rows", 0))
    if with_checksum:
        return rows, str(got.get("checksum") or 0)
    return rows


def write_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file (a report, a definition) as one file on any
    file system Hadoop can reach; refuses to replace an existing file."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(target, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return path


def _literal(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    """Names and types; whether a column may be NULL is not stored reliably."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _alter_schema(spark: SparkSession, qualified: str, schema: StructType) -> None:
    """Store a new schema for a table that stays registered throughout.

    A column that the new files lack stays at the end and reads as NULL, so
    queries that name it go on working."""
    given = {f.name for f in schema.fields}
    kept = [f for f in spark.table(qualified).schema.fields if f.name not in given]
    state, jvm = spark._jsparkSession.sessionState(), spark.sparkContext._jvm
    stored = jvm.org.apache.spark.sql.types.DataType.fromJson(StructType([*schema.fields, *kept]).json())
    state.catalog().alterTableDataSchema(state.sqlParser().parseTableIdentifier(qualified), stored)


def point_table(
    spark: SparkSession, qualified: str, location: str, fmt: str = "parquet", schema: StructType | None = None
) -> None:
    """Create the catalog table, or move it to ``location``. A registered
    table is never dropped: a changed schema is stored in place.

    Pass ``schema`` when it is known (a declared schema, or the frame just
    written): the table is then registered without listing and sampling
    the snapshot's files, which on a large table in object storage is the
    expensive part of registering it."""
    database = qualified.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if not spark.catalog.tableExists(qualified):
        if schema is None:
            spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION {_literal(location)}")
        else:
            spark.catalog.createTable(qualified, path=location, source=fmt, schema=schema)
        return
    current = schema if schema is not None else spark.read.format(fmt).load(location).schema
    stored = spark.table(qualified).schema
    if _shape(stored)[: len(current.fields)] != _shape(current):
        _alter_schema(spark, qualified, current)
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_literal(location)}")
    spark.catalog.refreshTable(qualified)


def table_location(spark: SparkSession, qualified: str) -> str | None:
    """Current location of a catalog table, or None if unregistered."""
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None
