"""Bronze expectation suites: uniqueness, completeness, ranges and
membership in a parent table.

Row-level checks of one table are fused into a single aggregate. Membership
is a left anti join against the parent's distinct ids, never a list
collected to the driver. A failed expectation is reported, never raised.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions import columns as C
from litlake.sources.lake import write_text
from litlake.operators.sets import orphan_count, rows_in_repeated_groups

TARGET_COLUMNS = [f"meta_alfabetizacao_{y}" for y in range(2024, 2031)]


@dataclass(frozen=True)
class Expectation:
    kind: str  # unique | not_null | between | in_parent
    columns: tuple[str, ...]
    minimum: float | None = None
    maximum: float | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Suite:
    table: str
    expectations: tuple[Expectation, ...] = field(default_factory=tuple)


def default_suites() -> list[Suite]:
    """The three suites: results (4 checks), targets (10) and students (4)."""
    return [
        Suite("municipios", (
            Expectation("unique", ("id_municipio", "ano", "serie", "rede")),
            Expectation("not_null", ("id_municipio",)),
            Expectation("not_null", ("ano",)),
            Expectation("between", ("taxa_alfabetizacao",), 0.0, 100.0),
        )),
        Suite("metas_municipios", (
            Expectation("unique", ("id_municipio", "ano", "rede")),
            Expectation("not_null", ("id_municipio",)),
            Expectation("in_parent", ("id_municipio",), parent="municipios"),
            *[Expectation("between", (c,), 0.0, 100.0) for c in TARGET_COLUMNS],
        )),
        Suite("alunos", (
            Expectation("not_null", ("id_municipio",)),
            Expectation("not_null", ("id_aluno",)),
            Expectation("in_parent", ("id_municipio",), parent="municipios"),
            Expectation("between", ("proficiencia",), 0.0, 1000.0),
        )),
    ]


def expect_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows belonging to a repeated key group (a key three times gives 3)."""
    return rows_in_repeated_groups(df, keys).select(
        F.lit(table).alias("tabela"), F.lit(",".join(keys)).alias("chave"), "repetidas",
        (F.col("repetidas") == 0).alias("passou"))


def expect_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL count per column; one aggregate pass for all columns."""
    agg = df.agg(*[C.count_where(F.col(c).isNull()).alias(c) for c in columns])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(c).cast("bigint").alias("nulos")) for c in columns
    ])).alias("r"))
    return rows.select(F.lit(table).alias("tabela"), "r.coluna", "r.nulos", (F.col("r.nulos") == 0).alias("passou"))


def expect_between(df: DataFrame, table: str, bounds: list[tuple[str, float, float]]) -> DataFrame:
    """Non-NULL, non-NaN values outside inclusive bounds, per column; one
    aggregate pass for all columns."""
    agg = df.agg(*[
        C.count_where(~F.isnan(F.col(c)) & ((F.col(c) < lo) | (F.col(c) > hi))).alias(c) for c, lo, hi in bounds
    ])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.lit(float(lo)).alias("minimo"), F.lit(float(hi)).alias("maximo"),
                 F.col(c).cast("bigint").alias("fora")) for c, lo, hi in bounds
    ])).alias("r"))
    return rows.select(F.lit(table).alias("tabela"), "r.coluna", "r.minimo", "r.maximo", "r.fora",
                       (F.col("r.fora") == 0).alias("passou"))


def expect_in_parent(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows (repeats counted) whose non-NULL value is absent from the
    parent's values."""
    counted = orphan_count(child.where(F.col(column).isNotNull()), parent.select(F.col(parent_column).alias(column)), column)
    return counted.select(F.lit(table).alias("tabela"), F.lit(column).alias("coluna"), F.col("observado").alias("fora"),
                          (F.col("observado") == 0).alias("passou"))


def unique_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared compound keys of results and targets."""
    return expect_unique(tables["municipios"], "municipios", ["id_municipio", "ano", "serie", "rede"]).unionByName(
        expect_unique(tables["metas_municipios"], "metas_municipios", ["id_municipio", "ano", "rede"]))


def not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return (
        expect_not_null(tables["municipios"], "municipios", ["id_municipio", "ano"])
        .unionByName(expect_not_null(tables["metas_municipios"], "metas_municipios", ["id_municipio"]))
        .unionByName(expect_not_null(tables["alunos"], "alunos", ["id_municipio", "id_aluno"]))
    )


def between_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return (
        expect_between(tables["municipios"], "municipios", [("taxa_alfabetizacao", 0.0, 100.0)])
        .unionByName(expect_between(tables["metas_municipios"], "metas_municipios", [(c, 0.0, 100.0) for c in TARGET_COLUMNS]))
        .unionByName(expect_between(tables["alunos"], "alunos", [("proficiencia", 0.0, 1000.0)]))
    )


def in_parent_checks(tables: dict[str, DataFrame]) -> DataFrame:
    parent = tables["municipios"]
    return expect_in_parent(tables["metas_municipios"], "metas_municipios", "id_municipio", parent, "id_municipio").unionByName(
        expect_in_parent(tables["alunos"], "alunos", "id_municipio", parent, "id_municipio"))


def validate_suite(suite: Suite, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per expectation of a suite: tipo, colunas, observado, passou.
    Row-level checks share one aggregate over the table."""
    df = tables[suite.table]
    row_level = [e for e in suite.expectations if e.kind in ("not_null", "between")]
    parts = []
    if row_level:
        aggs = []
        for i, e in enumerate(row_level):
            c = F.col(e.columns[0])
            if e.kind == "not_null":
                aggs.append(C.count_where(c.isNull()).alias(f"e{i}"))
            else:
                aggs.append(C.count_where(~F.isnan(c) & ((c < e.minimum) | (c > e.maximum))).alias(f"e{i}"))
        agg = df.agg(*aggs)
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(e.kind).alias("tipo"), F.lit(",".join(e.columns)).alias("colunas"),
                     F.col(f"e{i}").cast("bigint").alias("observado"))
            for i, e in enumerate(row_level)
        ])).alias("r")).select("r.*"))
    for e in suite.expectations:
        if e.kind == "unique":
            parts.append(rows_in_repeated_groups(df, list(e.columns)).select(
                F.lit("unique").alias("tipo"), F.lit(",".join(e.columns)).alias("colunas"),
                F.col("repetidas").alias("observado")))
        elif e.kind == "in_parent":
            r = expect_in_parent(df, suite.table, e.columns[0], tables[e.parent], e.columns[0])
            parts.append(r.select(F.lit("in_parent").alias("tipo"), F.lit(e.columns[0]).alias("colunas"),
                                  F.col("fora").alias("observado")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(suite.table).alias("tabela"), "*", (F.col("observado") == 0).alias("passou"))


def run_suites(
    spark: SparkSession, tables: dict[str, DataFrame], output_dir: str, suites: list[Suite] | None = None
) -> DataFrame:
    """Run every suite, save each definition and each result as JSON plus a
    summary, and return one row per table (tabela, passou, expectativas).
    A failed check never raises."""
    suites = suites or default_suites()
    out = output_dir.rstrip("/")
    for suite in suites:
        definition = json.dumps({"tabela": suite.table, "expectativas": [asdict(e) for e in suite.expectations]},
                                ensure_ascii=False)
        write_text(spark, f"{out}/suites/{suite.table}.json", definition)
        result = validate_suite(suite, tables)
        result.coalesce(1).write.mode("errorifexists").json(f"{out}/resultados/{suite.table}")
    saved = spark.read.json(f"{out}/resultados/*")
    summary = saved.groupBy("tabela").agg(
        F.bool_and("passou").alias("passou"), F.count("*").cast("int").alias("expectativas"))
    totals = summary.agg(F.count("*").alias("tabelas_verificadas"),
                         F.count_if(~F.col("passou")).alias("tabelas_reprovadas"))
    totals.coalesce(1).write.mode("errorifexists").json(f"{out}/resumo")
    summary.coalesce(1).write.mode("errorifexists").json(f"{out}/resumo_por_tabela")
    return summary.orderBy("tabela")
