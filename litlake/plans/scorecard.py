"""One table of evidence behind every quality verdict."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.config import DEFAULT, LiteracyConfig
from litlake.plans import expectations, quality
from litlake.session import new_run_id
from litlake.sources.lake import write_text

COLUMNS = ["regra", "tabela", "medida", "severidade", "esperado", "observado", "testados", "aprovado"]


def _expectation_rows(bronze: dict[str, DataFrame]) -> DataFrame:
    checks = [
        ("expect_unique", expectations.unique_checks(bronze), "chave", "repetidas"),
        ("expect_not_null", expectations.not_null_checks(bronze), "coluna", "nulos"),
        ("expect_between", expectations.between_checks(bronze), "coluna", "fora"),
        ("expect_in_parent", expectations.in_parent_checks(bronze), "coluna", "fora"),
    ]
    rows = [
        found.select(
            F.lit(name).alias("regra"), "tabela", F.col(measured).alias("medida"), F.lit(quality.WARNING).alias("severidade"),
            F.lit(0).cast("bigint").alias("esperado"), F.col(failing).alias("observado"), F.col("passou").alias("aprovado"))
        for name, found, measured, failing in checks
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


def _rule_rows(silver: dict[str, DataFrame], bronze: dict[str, DataFrame], config: LiteracyConfig) -> DataFrame:
    indicator, territory = silver["fato_indicador_municipio"], silver["dim_territorio"]
    results = "fato_indicador_municipio"
    none = F.lit(0)
    measures = [  # rule, table it checks, name of the value, expected value
        (quality.rule_referential(silver["meta_vs_resultado"], territory), "meta_vs_resultado", "observado", none),
        (quality.rule_id_format(indicator, config), results, "observado", none),
        (quality.rule_unique_key(indicator), results, "observado", none),
        (quality.rule_hierarchy(territory), "dim_territorio", "observado", none),
        (quality.rule_cutoff(bronze["alunos"], config), "alunos", "observado", none),
        (quality.rule_coverage(indicator, config), results, "municipios", F.lit(config.expected_municipalities)),
        (quality.rule_coverage(indicator, config), results, "anos", F.lit(config.expected_years)),
        (quality.rule_structural_nulls(indicator, config), results, "observado", none),
        (quality.rule_volume(bronze["municipios"], indicator), results, "silver", F.col("bronze")),
    ]
    rows = None
    for rule, table, measure, expected in measures:
        tested = F.col("testados") if "testados" in rule.columns else F.lit(None)
        one = rule.select(
            F.col("id").alias("regra"), F.lit(table).alias("tabela"), F.lit(measure).alias("medida"), "severidade",
            expected.cast("bigint").alias("esperado"), F.col(measure).cast("bigint").alias("observado"), "aprovado",
            tested.cast("bigint").alias("proprios"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def scorecard(silver: dict[str, DataFrame], bronze: dict[str, DataFrame], config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Expected and observed value of every expectation and rule, with the
    rows tested. Every check is evaluated, whatever the others find."""
    counts = None
    for name, table in {**{n: bronze[n] for n in ("municipios", "metas_municipios", "alunos")},
                        **{n: silver[n] for n in ("meta_vs_resultado", "dim_territorio", "fato_indicador_municipio")}}.items():
        one = table.agg(F.count("*").alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
        counts = one if counts is None else counts.unionByName(one)
    rows = _expectation_rows(bronze).unionByName(_rule_rows(silver, bronze, config), allowMissingColumns=True)
    return rows.join(counts, "tabela").withColumn("testados", F.coalesce("proprios", "linhas")).select(*COLUMNS)


def run_scorecard(
    spark: SparkSession, silver: dict[str, DataFrame], bronze: dict[str, DataFrame], report_dir: str,
    config: LiteracyConfig = DEFAULT,
) -> DataFrame:
    """Evaluate the scorecard, save it as a report and a summary with one
    entry per Bronze table, and return it. A failed check never raises."""
    card = scorecard(silver, bronze, config)
    rows = card.orderBy("regra", "tabela", "medida").collect()
    folder = f"{report_dir.rstrip('/')}/evidencias_{new_run_id()}"
    lines = ["| " + " | ".join(COLUMNS) + " |", "|" + "---|" * len(COLUMNS)]
    lines += ["| " + " | ".join(str(value) for value in row) + " |" for row in rows]
    write_text(spark, f"{folder}/relatorio.md", "\n".join(lines) + "\n")
    summary = []
    for table in ("municipios", "metas_municipios", "alunos"):
        own = [r for r in rows if r["tabela"] == table]
        summary.append({"tabela": table, "verificacoes": len(own), "reprovadas": sum(not r["aprovado"] for r in own)})
    write_text(spark, f"{folder}/resumo.json", json.dumps(summary, ensure_ascii=False))
    return spark.createDataFrame(rows, card.schema)
