"""One run over all layers of the lake, each reading what the one before wrote."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from litlake import schemas
from litlake.config import DEFAULT, LiteracyConfig
from litlake.plans import named, publish, quality
from litlake.sources import bronze
from litlake.sources.tables import read_catalog_tables

RUN_SCHEMA = "etapa string, item string, linhas bigint, aprovado boolean"


def run_lake(
    spark: SparkSession, source_root: str, lake_root: str, config: LiteracyConfig = DEFAULT,
    queries: Path | str = named.FOLDER, raise_on_block: bool = True,
) -> DataFrame:
    """Land and register Bronze, build and register Silver from it, judge the
    written Silver and run every saved query on it.

    Returns a row per stage (``etapa``) and table, rule or query: the rows
    written or returned, and a rule's verdict. Queries run whatever the
    verdict; with ``raise_on_block`` the run then ends in ``QualityGateError``
    if a blocking rule failed, whose ``rows`` holds the same table."""
    landed = bronze.ingest(spark, source_root, f"{lake_root}/bronze").collect()
    rows = [("bronze", r["tabela"], r["linhas"], None) for r in landed]
    inputs = read_catalog_tables(spark, "bronze", publish.BRONZE_INPUTS)
    built = publish.build_and_write(spark, inputs, f"{lake_root}/silver", config=config).collect()
    rows += [("silver", r["tabela"], r["linhas"], None) for r in built if r["camada"] == "silver"]
    written = read_catalog_tables(spark, "silver", schemas.SILVER)
    rules = quality.run_gate(spark, written, inputs, f"{lake_root}/reports", config, raise_on_block=False).collect()
    rows += [("qualidade", r["id"], None, r["aprovado"]) for r in rules]
    saved = named.run_saved(spark, "all", f"{lake_root}/exports", queries).collect()
    rows += [("consulta", r["consulta"], r["linhas"], None) for r in saved]
    result = spark.createDataFrame(rows, RUN_SCHEMA)
    blocking = [r["id"] for r in rules if r["bloqueia"]]
    if blocking and raise_on_block:
        raise quality.QualityGateError(f"blocking quality rules failed: {', '.join(blocking)}", result)
    return result
