"""Catalog operations: discover Bronze folders, declare Silver tables and
audit what is registered."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake import schemas
from litlake.sources.lake import point_table
from litlake.sources.tables import exists, latest_snapshot, list_folders

log = logging.getLogger(__name__)

COLUMNS_SCHEMA = "tabela string, coluna string, tipo string, posicao int"
AUDIT_SCHEMA = "tabela string, colunas int, linhas bigint"


class CatalogAuditError(RuntimeError):
    """Raised when an identifier column is not typed as text. ``listing`` has
    the tables that were found."""

    def __init__(self, message: str, listing: DataFrame):
        super().__init__(message)
        self.listing = listing


def _resolve(spark: SparkSession, root: str, entry: str) -> tuple[str, str] | None:
    """Table name and data location of one entry of a Bronze root: a table
    folder holding snapshots, a plain folder of files, or ``<name>.parquet``."""
    path = f"{root.rstrip('/')}/{entry}"
    name = entry[: -len(".parquet")] if entry.endswith(".parquet") else entry
    snapshot = latest_snapshot(spark, path)
    return name, snapshot or path


def _entries(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory() or name.endswith(".parquet"):
            names.append(name)
    return sorted(names)


def table_columns(spark: SparkSession, qualified_names: list[str]) -> DataFrame:
    """One row per registered table and column with SQL type and 1-based
    position."""
    rows = []
    for qualified in qualified_names:
        for pos, field in enumerate(spark.table(qualified).schema.fields, start=1):
            rows.append((qualified.split(".")[-1], field.name, field.dataType.simpleString(), pos))
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def discover(
    spark: SparkSession, bronze_root: str, database: str = "bronze", names: list[str] | None = None
) -> DataFrame:
    """Register or refresh one catalog table per entry of the Bronze root
    (optionally only the named tables), with the schema found in its files.
    A registered table whose folder has vanished stays registered. Returns
    the columns of the tables found."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    found = []
    for entry in _entries(spark, bronze_root):
        name, location = _resolve(spark, bronze_root, entry)
        if names is not None and name not in names:
            continue
        point_table(spark, f"{database}.{name}", location)
        found.append(f"{database}.{name}")
    return table_columns(spark, found).orderBy("tabela", "posicao")


def declare_silver(spark: SparkSession, silver_root: str, database: str = "silver") -> list[str]:
    """Create the Silver database and declare its eight tables with their
    declared schemas, as external Parquet tables (existing ones are kept)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    declared = []
    for name, schema in schemas.SILVER.items():
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=f"{silver_root.rstrip('/')}/{schemas.SILVER_FOLDERS[name]}",
                                      source="parquet", schema=schema)
        declared.append(qualified)
    return declared


def audit(
    spark: SparkSession,
    database: str = "bronze",
    expected_tables: int = 7,
    typed_tables: tuple[str, ...] = ("municipios", "alunos", "metas_municipios"),
    id_column: str = "id_municipio",
    raise_on_error: bool = True,
) -> DataFrame:
    """List every table of the database with column and row counts; warn
    unless the expected number is registered; fail unless ``id_column`` is a
    string in the named tables (a missing column fails). The listing is
    built before failing."""
    tables = sorted(t.name for t in spark.catalog.listTables(database))
    counts = None
    for name in tables:
        df = spark.table(f"{database}.{name}")
        one = df.agg(F.count("*").alias("linhas")).select(
            F.lit(name).alias("tabela"), F.lit(len(df.columns)).alias("colunas"), "linhas")
        counts = one if counts is None else counts.unionByName(one)
    listing = spark.createDataFrame(counts.collect() if counts is not None else [], AUDIT_SCHEMA)
    if len(tables) != expected_tables:
        log.warning("bronze catalog holds %d tables, expected %d", len(tables), expected_tables)
    wrong = []
    for name in typed_tables:
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            wrong.append(f"{name} (absent)")
            continue
        schema = spark.table(qualified).schema
        if id_column not in schema.fieldNames() or schema[id_column].dataType.simpleString() != "string":
            wrong.append(name)
    if wrong and raise_on_error:
        for row in listing.collect():
            log.error("catalog table %s: %d columns, %d rows", row["tabela"], row["colunas"], row["linhas"])
        raise CatalogAuditError(f"{id_column} is not typed string in: {', '.join(wrong)}", listing)
    return listing


def register_sources(spark: SparkSession, source_root: str, names: list[str], database: str = "bronze") -> None:
    """Register raw tables stored as ``<root>/<name>.parquet`` by name."""
    for name in names:
        path = f"{source_root.rstrip('/')}/{name}.parquet"
        if exists(spark, path):
            point_table(spark, f"{database}.{name}", path)


__all__ = ["discover", "declare_silver", "audit", "table_columns", "register_sources", "list_folders"]
