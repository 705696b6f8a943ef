"""Gold layer: consumption tables derived from Silver, written as snapshots
with catalog pointers like every other lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlake.config import DEFAULT, LiteracyConfig
from litlake.plans import analytics
from litlake.session import new_run_id
from litlake.sources.lake import point_table, write_snapshot

REPORT_SCHEMA = "tabela string, linhas bigint"


def gold_tables(silver_tables: dict[str, DataFrame], config: LiteracyConfig = DEFAULT) -> dict[str, DataFrame]:
    """The Gold tables as lazy plans over Silver tables."""
    indicator = silver_tables["fato_indicador_municipio"]
    targets = silver_tables["fato_meta"]
    return {
        "indicador_municipio_cobertura": analytics.indicator_with_coverage(indicator, targets, config.municipal_network),
        "meta_vs_resultado_uf": analytics.target_vs_result_state(silver_tables["fato_indicador_uf"], targets, config),
        "painel_balanceado": analytics.balanced_panel(indicator, config.municipal_network),
        "dispersao_uf": analytics.dispersion_by_state(indicator, config.municipal_network),
        "atributos_modelo": analytics.ml_features(indicator, targets, silver_tables["fato_aluno"], config.municipal_network),
    }


def build_gold(
    spark: SparkSession,
    silver_tables: dict[str, DataFrame],
    gold_root: str,
    database: str | None = "gold",
    config: LiteracyConfig = DEFAULT,
    run_id: str | None = None,
) -> DataFrame:
    """Write every Gold table into a new run folder, point the catalog at
    the new snapshots once all are written, and report rows per table."""
    run_id = run_id or new_run_id()
    written = []
    for name, df in gold_tables(silver_tables, config).items():
        path = f"{gold_root.rstrip('/')}/{name}/{run_id}"
        written.append((name, path, write_snapshot(df, path), df.schema))
    if database:
        for name, path, _, schema in written:
            point_table(spark, f"{database}.{name}", path, schema=schema)
    return spark.createDataFrame([(name, rows) for name, _, rows, _ in written], REPORT_SCHEMA)
