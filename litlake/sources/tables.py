"""Locating and scanning tables.

A source root holds one table per name, either as ``<root>/<name>.parquet``
(a file or folder of that name) or as ``<root>/<name>/`` (a Bronze folder).
Scans go through Spark's native Parquet reader so filters and projections
reach the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from litlake import schemas


def is_complete(spark: SparkSession, path: str) -> bool:
    """A snapshot is complete once its commit marker exists."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def complete_snapshots(spark: SparkSession, table_folder: str) -> list[str]:
    """Run ids of all complete snapshots below a table folder, oldest first."""
    return [n for n in list_folders(spark, table_folder) if is_complete(spark, f"{table_folder.rstrip('/')}/{n}")]


def latest_snapshot(spark: SparkSession, table_folder: str) -> str | None:
    """Newest complete snapshot below a table folder (run ids sort by time),
    or None."""
    for name in reversed(list_folders(spark, table_folder)):
        candidate = f"{table_folder.rstrip('/')}/{name}"
        if is_complete(spark, candidate):
            return candidate
    return None


def table_path(root: str, name: str, layout: str = "file") -> str:
    """Path of table ``name`` under ``root``: 'file' gives <root>/<name>.parquet,
    'folder' gives <root>/<name>."""
    root = root.rstrip("/")
    if layout == "file":
        return f"{root}/{name}.parquet"
    if layout == "folder":
        return f"{root}/{name}"
    raise ValueError(f"unknown layout {layout!r}")


def read_table(spark: SparkSession, root: str, name: str, layout: str = "file") -> DataFrame:
    """Scan one table by path. A folder that holds snapshots, such as a
    landed Bronze table, is read at its newest complete one."""
    path = table_path(root, name, layout)
    return spark.read.parquet(latest_snapshot(spark, path) or path)


def extract(spark: SparkSession, root: str, name: str, layout: str = "file") -> tuple[DataFrame, "Observation"]:
    """A whole source table with an observation that holds its row count
    once the frame has been written or otherwise fully consumed, so
    counting needs no second scan."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    observation = Observation(f"rows_{name}")
    df = read_table(spark, root, name, layout).observe(observation, F.count(F.lit(1)).alias("rows"))
    return df, observation


def read_tables(spark: SparkSession, root: str, names: Iterable[str], layout: str = "file") -> dict[str, DataFrame]:
    """Scan several tables by path under logical names."""
    return {n: read_table(spark, root, n, layout) for n in names}


def read_catalog_tables(spark: SparkSession, database: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The same tables by catalog name, qualified with their database."""
    return {n: spark.table(f"{database}.{n}") for n in names}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none if it is absent)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    names = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def read_first_available(
    spark: SparkSession, locations: list[str], schema: StructType | None = None
) -> DataFrame:
    """Read all ``*.parquet`` files of the first location that has any.

    Locations are tried in order (for example a remote copy, then a local
    one). Schemas of the files are merged. Raises when no location holds
    data: missing input is an error, never replaced by made-up rows."""
    for location in locations:
        if not exists(spark, location):
            continue
        reader = spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(latest_snapshot(spark, location) or location)
        except Exception as err:  # an empty folder has no schema to infer
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                continue
            raise
        return df
    raise FileNotFoundError(f"no Parquet files found in any of {locations}")


def stream_table(spark: SparkSession, root: str, name: str, layout: str = "file", max_files: int | None = None) -> DataFrame:
    """An unbounded stream over the files of one table, with the table's
    declared schema (streams never infer).

    Of a table that is landed in snapshots, each snapshot's files are streamed
    once, in the order in which they were written. A table that is landed whole
    again therefore comes again whole."""
    reader = spark.readStream.schema(schemas.BRONZE[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name, layout)
    if latest_snapshot(spark, path):
        reader = reader.option("recursiveFileLookup", True)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream watches folders: for a table that is one file, its parent,
    # keeping this table's file only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
