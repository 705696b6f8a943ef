"""Bronze landing: copy raw tables unchanged into their own folders."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from litlake import schemas
from litlake.session import new_run_id
from litlake.sources.lake import point_table, write_snapshot, write_text
from litlake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

LANDED_SCHEMA = "tabela string, linhas bigint"


def land_table(
    spark: SparkSession,
    df: DataFrame,
    bronze_root: str,
    name: str,
    run_id: str,
    database: str | None = "bronze",
    source: str | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Land one table whole under ``<bronze_root>/<name>/<run_id>``, save a
    provenance manifest beside the data and point the catalog table at it;
    returns the rows written.

    Row count and content checksum are observed during the write itself.
    The manifest is a hidden file (``_manifest.json``), so readers of the
    snapshot never see it as data."""
    location = f"{bronze_root.rstrip('/')}/{name}/{run_id}"
    rows, checksum = write_snapshot(df, location, partition_by=partition_by, with_checksum=True)
    manifest = {
        "tabela": name,
        "execucao": run_id,
        "origem": source,
        "linhas": rows,
        "checksum": checksum,
        "colunas": [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields],
        "gravado_em": datetime.now(timezone.utc).isoformat(),
    }
    write_text(spark, f"{location}/_manifest.json", json.dumps(manifest, ensure_ascii=False))
    if database:
        point_table(spark, f"{database}.{name}", location, schema=df.schema)
    return rows


def ingest(
    spark: SparkSession,
    source_root: str,
    bronze_root: str,
    tables: list[str] | None = None,
    source_layout: str = "file",
    database: str | None = "bronze",
    run_id: str | None = None,
) -> DataFrame:
    """Land each source table in order; the first failure stops the job
    (tables already landed stay landed). Returns (tabela, linhas)."""
    run_id = run_id or new_run_id()
    landed = []
    for name in tables or schemas.BRONZE_SOURCES:
        df = read_table(spark, source_root, name, source_layout)
        rows = land_table(spark, df, bronze_root, name, run_id, database,
                          source=table_path(source_root, name, source_layout))
        log.info("landed %s: %d rows", name, rows)
        landed.append((name, rows))
    return spark.createDataFrame(landed, LANDED_SCHEMA)
