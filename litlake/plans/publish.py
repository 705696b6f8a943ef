"""Building, writing and publishing the Silver layer.

Tables that feed other tables (conformed municipal results, resolved
targets, target-versus-result) are written once and read back, so nothing
is recomputed and the lineage of downstream tables is cut at a durable,
shared location. Row counts come from ``observe`` during the writes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake import schemas
from litlake.config import DEFAULT, LiteracyConfig
from litlake.operators.schema import enforce_schema
from litlake.plans import analytics, quality, silver
from litlake.session import new_run_id
from litlake.sources.lake import point_table, write_snapshot

log = logging.getLogger(__name__)

BRONZE_INPUTS = ["municipios", "alfabetizacao", "alunos", "metas_municipios", "metas_uf", "metas_brasil"]
SMALL_TABLES = {"dim_rede"}
REPORT_SCHEMA = "camada string, tabela string, linhas bigint"
PUBLISH_SCHEMA = "tabela string, linhas bigint, publicada boolean"


def _write(spark: SparkSession, df: DataFrame, run_root: str, name: str, partition_by=None) -> tuple[str, int]:
    path = f"{run_root.rstrip('/')}/{schemas.SILVER_FOLDERS[name]}"
    rows = write_snapshot(df, path, single_file=name in SMALL_TABLES,
                          partition_by=(partition_by or {}).get(name))
    return path, rows


def _registered_schema(name: str, partition_by: dict[str, list[str]] | None):
    """The declared schema, unless the table is laid out in partition
    folders (then the catalog learns the layout from the files)."""
    return None if (partition_by or {}).get(name) else schemas.SILVER[name]


def read_silver(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a written Silver table back in its declared column order."""
    return enforce_schema(spark.read.parquet(path), schemas.SILVER[name])


def write_silver(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    run_root: str,
    config: LiteracyConfig = DEFAULT,
    partition_by: dict[str, list[str]] | None = None,
) -> tuple[dict[str, str], dict[str, int]]:
    """Build and write the eight Silver tables below ``run_root``.

    Returns their locations and the rows written. ``quarentena`` is written
    even when empty."""
    paths, rows = {}, {}

    def put(name, df):
        paths[name], rows[name] = _write(spark, df, run_root, name, partition_by)
        return read_silver(spark, paths[name], name)

    put("dim_rede", silver.dim_network(spark))
    put("dim_territorio", silver.dim_territory(bronze["municipios"]))
    indicator = put("fato_indicador_municipio", silver.fact_indicator_municipality(bronze["municipios"], config))
    put("fato_indicador_uf", silver.fact_indicator_state(bronze["alfabetizacao"], config))
    put("fato_aluno", silver.fact_student(bronze["alunos"], config))
    history = silver.target_history(bronze["metas_municipios"], bronze["metas_uf"], bronze["metas_brasil"], config)
    targets = put("fato_meta", silver.fact_target(history))
    comparison = put("meta_vs_resultado", silver.target_vs_result(indicator, targets, config))
    put("quarentena", silver.quarantine_rows(comparison, config))
    return paths, rows


def written_silver(
    spark: SparkSession, bronze: dict[str, DataFrame], run_root: str, config: LiteracyConfig = DEFAULT
) -> dict[str, DataFrame]:
    """Build Silver once into a run folder and return the tables as written,
    for work that reads several of them or judges them."""
    paths, _ = write_silver(spark, bronze, run_root, config)
    return {name: read_silver(spark, path, name) for name, path in paths.items()}


def _bronze_counts(bronze: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    counted = None
    for name in BRONZE_INPUTS:
        one = bronze[name].agg(F.count("*").alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
        counted = one if counted is None else counted.unionByName(one)
    return [("bronze", r["tabela"], int(r["linhas"])) for r in counted.collect()]


def build_and_write(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    silver_root: str,
    database: str | None = "silver",
    config: LiteracyConfig = DEFAULT,
    run_id: str | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Build the Silver layer into a new run folder, point the catalog
    tables at it and report rows of inputs and outputs, the status
    composition and the attainment rate (the last two in the log).

    ``partition_by`` optionally lays out tables by columns, for example
    ``{"fato_aluno": ["ano"]}`` so year filters prune whole folders;
    ``read_silver`` restores the declared column order on read."""
    run_id = run_id or new_run_id()
    run_root = f"{silver_root.rstrip('/')}/{run_id}"
    paths, rows = write_silver(spark, bronze, run_root, config, partition_by)
    if database:
        for name, path in paths.items():
            point_table(spark, f"{database}.{name}", path, schema=_registered_schema(name, partition_by))
    comparison = read_silver(spark, paths["meta_vs_resultado"], "meta_vs_resultado")
    for r in analytics.status_summary(comparison).collect():
        log.info("status %s: %d rows, %d municipalities", r["situacao_meta"], r["linhas"], r["municipios"])
        if r["situacao_meta"] == "comparavel":
            log.info("attainment: %d of %d comparable rows", r["atingiram"], r["linhas"])
    report = _bronze_counts(bronze) + [("silver", name, n) for name, n in rows.items()]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def staged_publish(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    lake_root: str,
    database: str = "silver",
    config: LiteracyConfig = DEFAULT,
    raise_on_block: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Build Silver into a fresh run folder, evaluate the quality gate on
    the staged tables, and publish (repoint the catalog tables) only when no
    blocking rule failed.

    Staged tables are never visible to readers before the gate passes, and
    publishing is a pointer move per table, so a stop at any point leaves
    each published table wholly old or wholly new; a rerun simply stages a
    new run. When the gate blocks, the report is saved first, published
    tables stay as they were, and ``QualityGateError`` is raised unless
    ``raise_on_block`` is false."""
    run_id = run_id or new_run_id()
    root = lake_root.rstrip("/")
    paths, rows = write_silver(spark, bronze, f"{root}/silver_runs/{run_id}", config)
    staged = {name: read_silver(spark, path, name) for name, path in paths.items()}
    gate = quality.run_gate(spark, staged, bronze, f"{root}/reports", config, raise_on_block=False, database=database)
    blocking = [r["id"] for r in gate.where(F.col("bloqueia")).collect()]
    publish = not blocking
    if publish:
        for name, path in paths.items():
            point_table(spark, f"{database}.{name}", path, schema=schemas.SILVER[name])
    result = spark.createDataFrame([(name, rows[name], publish) for name in schemas.SILVER], PUBLISH_SCHEMA)
    if blocking:
        message = f"Silver run {run_id} not published; blocking rules failed: {', '.join(blocking)}"
        if raise_on_block:
            raise quality.QualityGateError(message)
        log.error(message)
    return result
