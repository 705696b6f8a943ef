"""Silver quality rules and the severity-based gate.

Each rule yields one typed row: id, severity, what it observed and whether
it passed. Rules over the conformed municipal results are fused into a
single aggregate pass when the whole gate runs, instead of one scan per
rule. Only the final rule table (eight rows) and two one-row summaries ever
reach the driver, to write the report and decide the verdict.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from litlake.config import DEFAULT, LiteracyConfig
from litlake.functions import columns as C
from litlake.operators.sets import orphan_count
from litlake.plans import analytics
from litlake.sources.lake import write_text

log = logging.getLogger(__name__)

BLOCKING = "bloqueante"
WARNING = "alerta"
SEVERITY = {"Q1": BLOCKING, "Q2": BLOCKING, "Q3": BLOCKING, "Q4": BLOCKING, "Q5": BLOCKING,
            "Q6": WARNING, "Q7": WARNING, "Q8": BLOCKING}
NAMES = {
    "Q1": "integridade referencial",
    "Q2": "codigos como texto",
    "Q3": "unicidade de chaves",
    "Q4": "vinculo territorial",
    "Q5": "ponto de corte",
    "Q6": "cobertura",
    "Q7": "nulos estruturais",
    "Q8": "conservacao de volume",
}

GATE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("severidade", StringType()),
    StructField("aprovado", BooleanType()),
    StructField("bloqueia", BooleanType()),
])


class QualityGateError(RuntimeError):
    """Raised after the report is saved when a blocking rule failed. ``rows``
    has what the run would have returned, where it returns more than rules."""

    def __init__(self, message: str, rows: DataFrame | None = None):
        super().__init__(message)
        self.rows = rows


def _rule(df: DataFrame, rule_id: str, passed) -> DataFrame:
    cols = [c for c in df.columns]
    return df.select(F.lit(rule_id).alias("id"), F.lit(SEVERITY[rule_id]).alias("severidade"), *cols,
                     passed.alias("aprovado"))


def rule_referential(comparison: DataFrame, territory: DataFrame) -> DataFrame:
    """Q1: target-versus-result rows whose municipality is missing from the
    territory dimension (NULL ids included). Counts rows, not ids."""
    observed = orphan_count(comparison, territory, "id_municipio")
    return _rule(observed, "Q1", F.col("observado") == 0)


def _id_type(indicator: DataFrame) -> str:
    return indicator.schema["id_municipio"].dataType.simpleString() if "id_municipio" in indicator.columns else "ausente"


def rule_id_format(indicator: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Q2: municipal ids are typed as text and have the expected length;
    NULL ids pass and digits are not checked."""
    kind = _id_type(indicator)
    length = F.length(F.col("id_municipio").cast("string"))
    observed = indicator.agg(C.count_where(length != config.id_length).alias("observado"))
    observed = observed.select(F.lit(kind).alias("tipo"), "observado")
    return _rule(observed, "Q2", (F.col("tipo") == "string") & (F.col("observado") == 0))


def rule_unique_key(indicator: DataFrame) -> DataFrame:
    """Q3: key groups (ano, id_municipio, rede_codigo) holding more than one
    row; NULLs group together and a key present three times adds one."""
    groups = indicator.groupBy("ano", "id_municipio", "rede_codigo").count()
    observed = groups.agg(F.count_if(F.col("count") > 1).alias("observado"))
    return _rule(observed, "Q3", F.col("observado") == 0)


def rule_hierarchy(territory: DataFrame) -> DataFrame:
    """Q4: territory rows lacking a state or a region."""
    observed = territory.agg(
        C.count_where(F.col("sigla_uf").isNull() | F.col("regiao").isNull()).alias("observado"))
    return _rule(observed, "Q4", F.col("observado") == 0)


def rule_cutoff(bronze_students: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Q5: on raw student rows with a score, the literacy flag agrees with
    the cutoff. Other or NULL flags pass."""
    score = F.col("proficiencia")
    flag = F.col("alfabetizado")
    wrong = ((score >= config.cutoff) & (flag == "0")) | ((score < config.cutoff) & (flag == "1"))
    observed = bronze_students.agg(
        C.count_where(score.isNotNull() & wrong).alias("observado"),
        F.count(score).alias("testados"),
    )
    return _rule(observed, "Q5", F.col("observado") == 0)


def rule_coverage(indicator: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Q6 (warning): distinct municipalities and years equal the expected
    counts."""
    observed = indicator.agg(
        F.count_distinct("id_municipio").alias("municipios"),
        F.count_distinct("ano").alias("anos"),
    )
    passed = (F.col("municipios") == config.expected_municipalities) & (F.col("anos") == config.expected_years)
    return _rule(observed, "Q6", passed)


def rule_structural_nulls(indicator: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Q7 (warning): the level distribution exists exactly in rows of the
    level year; NULL years pass."""
    differs = F.col("ano").isNotNull() & (F.col("tem_distribuicao_nivel") != (F.col("ano") == config.level_year))
    observed = indicator.agg(C.count_where(differs).alias("observado"))
    return _rule(observed, "Q7", F.col("observado") == 0)


def rule_volume(bronze_results: DataFrame, indicator: DataFrame) -> DataFrame:
    """Q8: raw municipal results and the conformed table have equal row
    counts. Two one-row aggregates joined side by side."""
    bronze = bronze_results.agg(F.count("*").alias("bronze"))
    silver = indicator.agg(F.count("*").alias("silver"))
    observed = bronze.crossJoin(silver)
    return _rule(observed, "Q8", F.col("bronze") == F.col("silver"))


def expected_values(config: LiteracyConfig) -> dict[str, str]:
    """What each rule expects, in the order of the values it observes."""
    return {
        "Q1": "0 linhas fora da dimensao",
        "Q2": "string, 0 codigos fora do tamanho",
        "Q3": "0 chaves repetidas",
        "Q4": "0 territorios sem UF ou regiao",
        "Q5": "0 alunos em desacordo com o corte",
        "Q6": f"{config.expected_municipalities} municipios, {config.expected_years} anos",
        "Q7": "0 linhas com distribuicao fora do ano",
        "Q8": "linhas bronze = linhas silver",
    }


def evaluate_rules(
    silver: dict[str, DataFrame], bronze: dict[str, DataFrame], config: LiteracyConfig = DEFAULT
) -> DataFrame:
    """All eight rules as one small table (id, severidade, aprovado,
    bloqueia, and as text what was expected and observed); every rule is
    evaluated, with no short circuit.

    Q2, Q6, Q7 and the Silver side of Q8 share one aggregate over the
    conformed municipal results."""
    indicator = silver["fato_indicador_municipio"]
    kind = _id_type(indicator)
    fused = indicator.agg(
        C.count_where(F.length(F.col("id_municipio").cast("string")) != config.id_length).alias("q2"),
        F.count_distinct("id_municipio").alias("q6_ids"),
        F.count_distinct("ano").alias("q6_years"),
        C.count_where(F.col("ano").isNotNull()
                      & (F.col("tem_distribuicao_nivel") != (F.col("ano") == config.level_year))).alias("q7"),
        F.count("*").alias("q8_silver"),
    ).crossJoin(bronze["municipios"].agg(F.count("*").alias("q8_bronze")))
    passed = fused.select(
        F.lit(kind == "string").alias("Q2_type"),
        (F.col("q2") == 0).alias("Q2"),
        ((F.col("q6_ids") == config.expected_municipalities) & (F.col("q6_years") == config.expected_years)).alias("Q6"),
        (F.col("q7") == 0).alias("Q7"),
        (F.col("q8_silver") == F.col("q8_bronze")).alias("Q8"),
        F.concat(F.lit(f"{kind}, "), "q2").alias("Q2_seen"),
        F.concat_ws(", ", "q6_ids", "q6_years").alias("Q6_seen"),
        F.col("q7").cast("string").alias("Q7_seen"),
        F.concat_ws(", ", "q8_bronze", "q8_silver").alias("Q8_seen"),
    ).withColumn("Q2", F.col("Q2_type") & F.col("Q2"))
    separate = {
        "Q1": rule_referential(silver["meta_vs_resultado"], silver["dim_territorio"]),
        "Q3": rule_unique_key(indicator),
        "Q4": rule_hierarchy(silver["dim_territorio"]),
        "Q5": rule_cutoff(bronze["alunos"], config),
    }
    fused_rows = passed.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("id"), F.col(r).alias("aprovado"), F.col(f"{r}_seen").alias("observado"))
        for r in ("Q2", "Q6", "Q7", "Q8")
    ])).alias("r")).select("r.*")
    rows = fused_rows
    for df in separate.values():
        rows = rows.unionByName(df.select("id", "aprovado", F.col("observado").cast("string").alias("observado")))
    severity = C.lookup(SEVERITY, "id")
    return rows.select(
        "id", severity.alias("severidade"), "aprovado",
        ((severity == BLOCKING) & ~F.coalesce(F.col("aprovado"), F.lit(False))).alias("bloqueia"),
        C.lookup(expected_values(config), "id").alias("esperado"), "observado",
    ).orderBy("id")


def render_report(
    rules: list, composition: list, attained: int, comparable: int, run_time: _dt.datetime, database: str
) -> str:
    """The Markdown quality report for one gate run."""
    blocking = [r["id"] for r in rules if r["bloqueia"]]
    verdict = "REPROVADA" if blocking else "APROVADA"
    passed = sum(1 for r in rules if r["aprovado"])
    pct = round(100.0 * attained / comparable, 1) if comparable else 0.0
    lines = [
        f"# Relatorio de qualidade - camada silver ({database})",
        "",
        f"Execucao: {run_time.strftime('%Y-%m-%d %H:%M:%S UTC')}",
        "",
        f"**Veredito: {verdict}**",
        "",
        f"- Regras aprovadas: {passed}",
        f"- Regras reprovadas: {len(rules) - passed}",
        f"- Regras bloqueantes reprovadas: {len(blocking)}",
        "",
        "| Regra | Nome | Severidade | Aprovada | Bloqueia | Esperado | Observado |",
        "|---|---|---|---|---|---|---|",
    ]
    for r in rules:
        lines.append(f"| {r['id']} | {NAMES.get(r['id'], '')} | {r['severidade']} | "
                     f"{'sim' if r['aprovado'] else 'nao'} | {'sim' if r['bloqueia'] else 'nao'} | {r['esperado']} | {r['observado']} |")
    lines += ["", "## Composicao de meta_vs_resultado", "", "| Situacao | Linhas | Municipios |", "|---|---|---|"]
    for c in composition:
        lines.append(f"| {c['situacao_meta']} | {c['linhas']} | {c['municipios']} |")
    lines += ["", "## Atingimento", "", f"{attained} de {comparable} comparaveis atingiram a meta ({pct}%)."]
    return "\n".join(lines) + "\n"


def run_gate(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    bronze: dict[str, DataFrame],
    report_dir: str,
    config: LiteracyConfig = DEFAULT,
    raise_on_block: bool = True,
    database: str = "silver",
) -> DataFrame:
    """Evaluate every rule, save a timestamped Markdown report, then raise
    ``QualityGateError`` naming the blocking rules when any failed.

    Returns the rule table as a small local DataFrame."""
    rules = evaluate_rules(silver, bronze, config).collect()
    # One pass over target-versus-result gives both the composition and the
    # attainment rate (attained rows are counted among comparable ones).
    composition = analytics.status_summary(silver["meta_vs_resultado"]).collect()
    comparable = [c for c in composition if c["situacao_meta"] == "comparavel"]
    attained = comparable[0]["atingiram"] if comparable else 0
    total = comparable[0]["linhas"] if comparable else 0
    now = _dt.datetime.now(_dt.timezone.utc)
    text = render_report(rules, composition, attained, total, now, database)
    path = f"{report_dir.rstrip('/')}/qualidade_silver_{now.strftime('%Y%m%dT%H%M%S%fZ')}.md"
    write_text(spark, path, text)
    log.info("quality report saved to %s", path)
    blocking = [r["id"] for r in rules if r["bloqueia"]]
    result = spark.createDataFrame([tuple(r)[: len(GATE_SCHEMA)] for r in rules], GATE_SCHEMA)
    if blocking and raise_on_block:
        raise QualityGateError(f"blocking quality rules failed: {', '.join(blocking)} (report: {path})")
    return result
