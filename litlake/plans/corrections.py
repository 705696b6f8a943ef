"""Applying the corrections feed to published municipal results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litlake.functions.columns import nan_to_null
from litlake.operators.ranking import latest_per_group

ADDRESS = ["ano", "id_municipio", "serie", "rede"]
# Targets are addressed by vintage, municipality and network text.
TARGET_ADDRESS = ["ano", "id_municipio", "rede"]


def latest_corrections(events: DataFrame, table: str, columns: list[str], address: list[str] = ADDRESS) -> DataFrame:
    """Per address, the winning correction of every column: the event with
    the greatest publication time, ties to the greatest event id. Removals
    and NULL values set the column to NULL.

    One grouped aggregate computes all columns at once; ``max`` over a
    struct aggregates partially, so an address with many events (or many
    redeliveries) is reduced on the map side. Redelivered copies agree in
    everything that decides the winner, so they need no separate pass."""
    relevant = events.where((F.col("tabela") == table) & F.col("campo").isin(*columns))
    value = F.when(F.col("tipo") == "remocao", F.lit(None).cast("double")).otherwise(F.col("valor").cast("double"))
    winners = [
        F.max(F.when(F.col("campo") == c, F.struct(F.col("publicado_em"), F.col("id_evento"), value.alias("v")))).alias(f"_w_{c}")
        for c in columns
    ]
    return relevant.groupBy(*address).agg(*winners)


def merge_corrections(results: DataFrame, events: DataFrame, table: str = "municipios",
                      address: list[str] = ADDRESS) -> DataFrame:
    """Results with the latest correction applied to each addressed value.

    Every result row is kept, in its original column order; events whose
    address matches no row, or whose column is not a result column, change
    nothing and insert nothing. Applying the same feed twice, or in another
    order, gives the same table."""
    measures = [c for c in results.columns if c not in address and dict(results.dtypes)[c] == "double"]
    winners = latest_corrections(events, table, measures, address)
    renamed = winners.select(*[F.col(a).alias(f"_a_{a}") for a in address], *[f"_w_{c}" for c in measures])
    condition = None
    for a in address:
        term = results[a] == renamed[f"_a_{a}"]
        condition = term if condition is None else condition & term
    joined = results.join(renamed, condition, "left")
    out = []
    for c in results.columns:
        if c in measures:
            w = F.col(f"_w_{c}")
            out.append(F.when(w.isNotNull(), w["v"]).otherwise(F.col(c)).alias(c))
        else:
            out.append(results[c].alias(c))
    return joined.select(*out)


def feed_profile(events: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Delivery quality of the corrections feed per source and type.

    First one row per event (deliveries counted, earliest arrival kept; all
    copies agree on source, type, publication time and value), then one
    row per (fonte, tipo): linhas = deliveries, eventos = distinct events,
    reentregas = deliveries beyond the first, atrasados = events first
    received more than ``late_after_hours`` after publication, antecipados =
    events first received before their publication time, sem_valor =
    non-removal events without a value. Both steps aggregate partially, so
    an event delivered many times or a dominant source is reduced on the
    map side."""
    per_event = events.groupBy("id_evento").agg(
        F.count("*").alias("entregas"),
        F.min("recebido_em").alias("primeiro_recebimento"),
        F.max(F.struct("publicado_em", "fonte", "tipo", "valor")).alias("e"),
    )
    delay_hours = (F.unix_micros("primeiro_recebimento") - F.unix_micros("e.publicado_em")) / F.lit(3.6e9)
    return (
        per_event.groupBy(F.col("e.fonte").alias("fonte"), F.col("e.tipo").alias("tipo"))
        .agg(
            F.sum("entregas").cast("bigint").alias("linhas"),
            F.count("*").alias("eventos"),
            (F.sum("entregas") - F.count("*")).cast("bigint").alias("reentregas"),
            F.count_if(delay_hours > late_after_hours).alias("atrasados"),
            F.count_if(delay_hours < 0).alias("antecipados"),
            F.count_if(F.col("e.valor").isNull() & (F.col("e.tipo") != "remocao")).alias("sem_valor"),
        )
        .orderBy("fonte", "tipo")
    )


def disputed_values(events: DataFrame) -> DataFrame:
    """Published values on which sources contradict each other: one row per
    value and source with what the source said last, ``vigente`` marking the one
    in force. A removal says that there is no value.

    Events are reduced to one per value and source first, redeliveries with
    them; the window holds the sources of one value."""
    value = ["tabela", *ADDRESS, "campo"]
    said = events.withColumn("valor", F.when(F.col("tipo") != "remocao", nan_to_null("valor")))
    last = latest_per_group(said, [*value, "fonte"], ["publicado_em", "id_evento"], ["valor"])
    own = Window.partitionBy(*value)
    given, sources = F.count("valor").over(own), F.count("*").over(own)
    differ = (F.min("valor").over(own) != F.max("valor").over(own)) | ((given > 0) & (given < sources))
    moment = F.struct("publicado_em", "id_evento")
    marked = last.select("*", F.coalesce(differ, F.lit(False)).alias("_differ"), (moment == F.max(moment).over(own)).alias("vigente"))
    return marked.where("_differ").select(
        "tabela", "ano", "id_municipio", "rede", "serie", "campo", "fonte", "valor", "publicado_em", "id_evento", "vigente")
