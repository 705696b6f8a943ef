"""Alerts on runs that succeed with implausible numbers.

A run judges the lake as known at the end of a month. Its counts go to a history
and are held against the counts of the runs before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litlake.config import DEFAULT, LiteracyConfig
from litlake.operators.ranking import latest_per_group
from litlake.plans import corrections, silver
from litlake.session import new_run_id
from litlake.sources.lake import write_snapshot
from litlake.sources.tables import is_complete, list_folders

STATUSES = ["ano_base", "comparavel", "meta_nao_publicada", "municipio_sem_meta"]
HISTORY = "mes date, medida string, linhas bigint, execucao string"


def first_arrivals(events: DataFrame) -> DataFrame:
    """Each event once, with the month (UTC) in which it first arrived as ``mes``."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("recebido_em") / F.lit(86_400_000_000)).cast("int"))
    copy = F.min_by(F.struct(*[c for c in events.columns if c != "id_evento"]), "recebido_em")
    return events.groupBy("id_evento").agg(copy.alias("e")).select("id_evento", "e.*").withColumn("mes", F.trunc(day, "month"))


def run_counts(published: dict[str, DataFrame], arrived: DataFrame, months: list[dt.date], config: LiteracyConfig = DEFAULT) -> DataFrame:
    """The counts of the runs of some months, all in one job.

    A municipality in one month counts as a municipality of its own, so the
    usual merge and comparison judge all months side by side. Of a value's
    corrections only the winner of each arrival month is carried on to later
    months."""
    every = F.array(*[F.lit(m) for m in months])
    per_month = lambda rows, wanted: rows.withColumn("mes", F.explode(wanted)).withColumn(
        "id_municipio", F.concat(F.date_format("mes", "yyyy-MM "), "id_municipio"))
    value = ["tabela", *corrections.ADDRESS, "campo", "mes"]
    winners = latest_per_group(arrived.where(F.col("tabela").isin("municipios", "metas_municipios")), value, ["publicado_em", "id_evento"], ["tipo", "valor"])
    arrival = F.col("chegada")
    known = per_month(winners.withColumnRenamed("mes", "chegada"), F.filter(every, lambda m: m >= arrival)).drop("mes")
    # Only the measures compared are merged, and a month's copy of a row keeps its month in its id.
    network = F.col("rede").cast("string") == config.municipal_network
    results = per_month(published["municipios"].where(network).select(*corrections.ADDRESS, "taxa_alfabetizacao", "media_portugues"), every).drop("mes")
    results = corrections.merge_corrections(results, known)
    wide = per_month(published["metas_municipios"], every).drop("mes")
    wide = corrections.merge_corrections(wide, known, "metas_municipios", corrections.TARGET_ADDRESS)
    targets = silver.fact_target(silver.target_history(wide, published["metas_uf"], published["metas_brasil"], config)).where(
        (F.col("nivel_territorial") == "municipio") & (F.col("rede_codigo") == config.municipal_network))
    results = results.select(F.col("ano").cast("int").alias("ano"), "id_municipio", F.nanvl("taxa_alfabetizacao", F.lit(None)).alias("taxa_alfabetizacao"))
    judged = silver.compare_with_targets(results, targets, "id_municipio", "municipio_sem_meta", config, carry=())
    status = F.col("situacao_meta")
    measures = {s: status == s for s in STATUSES}
    measures |= {"quarentena": status.isin(*config.quarantine_reasons), "atingiram": F.coalesce("atingiu_meta", F.lit(False))}
    counts = judged.groupBy(F.to_date(F.substring("id_municipio", 1, 7), "yyyy-MM").alias("mes")).agg(
        *[F.count_if(condition).alias(name) for name, condition in measures.items()])
    events = arrived.where(F.col("mes").isin(*months)).groupBy("mes").agg(F.count("*").alias("retificacoes"))
    both = events.join(counts, "mes", "left").select("mes", *[F.coalesce(c, F.lit(0)).alias(c) for c in [*measures, "retificacoes"]])
    return both.unpivot("mes", [*measures, "retificacoes"], "medida", "linhas")


def record(counts: DataFrame, history: str) -> None:
    """Add runs to the history. Those of months that are in it already take the
    place of the earlier ones for every reader."""
    run = new_run_id()
    write_snapshot(counts.select("mes", "medida", "linhas", F.lit(run).alias("execucao")), f"{history}/{run}", single_file=True)


def recorded(spark: SparkSession, history: str) -> DataFrame:
    """The last recorded counts of every month."""
    paths = [f"{history}/{name}" for name in list_folders(spark, history)]
    entries = spark.read.schema(HISTORY).parquet(*[p for p in paths if is_complete(spark, p)])
    return latest_per_group(entries, ["mes", "medida"], ["execucao"], ["linhas"]).drop("execucao")


def alerts(counts: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Each run's counts beside the median of all earlier runs, flagged where
    they differ by more than ``tolerance`` of it. The first run has no median.
    A window holds one row per month."""
    before = Window.partitionBy("medida").orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.sort_array(F.collect_list("linhas").over(before))
    n = F.size("_earlier")
    middle = (F.get("_earlier", F.floor((n - 1) / 2).cast("int")) + F.get("_earlier", F.floor(n / 2).cast("int"))) / 2
    rows = counts.withColumn("_earlier", earlier).withColumn("esperado", F.when(n > 0, middle))
    away = F.abs(F.col("linhas") - F.col("esperado")) > tolerance * F.col("esperado")
    return rows.select("mes", "medida", "linhas", "esperado", away.alias("implausivel"))


def replay(spark: SparkSession, published: dict[str, DataFrame], events: DataFrame, history: str) -> DataFrame:
    """Run every month in which events arrived, record the counts and return all
    runs with their alerts, which never fail a run."""
    arrived = first_arrivals(events.drop("observacao"))
    months = [r["mes"] for r in arrived.select("mes").distinct().orderBy("mes").collect()]
    if months or not list_folders(spark, history):
        record(run_counts(published, arrived, months) if months else spark.createDataFrame([], HISTORY).drop("execucao"), history)
    return alerts(recorded(spark, history))
