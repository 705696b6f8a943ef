"""Municipal results whose target verdict no longer is what was published.

As corrections arrive, the winning one of every corrected value is kept. Each
micro-batch looks again at the municipalities it touches only: their published
rows, with and without all winning corrections so far, are compared with their
targets, and the differing rows replace the municipality's earlier entry in the
list. An entry may become empty, which takes rows off the list when a verdict
returns to the published one.

Winners are the greatest by publication time and event id, so redeliveries,
late events and the cut into batches change nothing. Both the winners and the
list's entries are written once per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from litlake import schemas
from litlake.config import DEFAULT, LiteracyConfig
from litlake.functions import columns as C
from litlake.operators.ranking import latest_per_group
from litlake.plans import corrections, silver
from litlake.sources.tables import read_tables, stream_table
from litlake.streaming.sinks import BATCH_COLUMN, history_paths, read_batches, read_paths, write_history

PUBLISHED = ["municipios", "metas_municipios", "metas_uf", "metas_brasil"]
VALUE = ["tabela", "ano", "id_municipio", "serie", "rede", "campo"]
WINNER = ["publicado_em", "id_evento", "tipo", "valor"]
EVENTS = schemas.BRONZE["retificacoes"]
WINNERS = StructType([EVENTS[c] for c in VALUE + WINNER])
MOMENTS = ("antes", "depois")
CHANGES = StructType().add("ano", "integer").add("id_municipio", "string").add("sigla_uf", "string")
for _name, _type in (("taxa", "double"), ("meta", "double"), ("atingiu", "boolean"), ("situacao", "string")):
    for _moment in MOMENTS:
        CHANGES = CHANGES.add(f"{_name}_{_moment}", _type)
ENTRIES = StructType().add("id_municipio", "string").add("linhas", ArrayType(CHANGES))


@dataclass(frozen=True)
class AttainmentFolders:
    """Where the stream over one feed keeps its progress, state and list."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def winners(self) -> str:
        return f"{self.root}/vencedoras"

    @property
    def entries(self) -> str:
        return f"{self.root}/municipios"


def winning(events: DataFrame) -> DataFrame:
    """The winning correction of every corrected value."""
    return latest_per_group(events, VALUE, WINNER[:2], WINNER[2:]).select(*WINNERS.fieldNames())


def newest(entries: DataFrame) -> DataFrame:
    """The entry of each municipality from the last batch that touched it."""
    return entries.groupBy("id_municipio").agg(F.max_by("linhas", BATCH_COLUMN).alias("linhas"))


def changed_rows(published: dict[str, DataFrame], winners: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Municipal-network results whose attainment or status differs between
    the published tables and those with corrections, with both."""
    results = published["municipios"].where(F.col("rede").cast("string") == config.municipal_network)
    # The corrected row keeps the published rate beside its own.
    results = results.withColumn("taxa_antes", C.nan_to_null("taxa_alfabetizacao"))
    results = corrections.merge_corrections(results, winners).select(
        C.to_int("ano").alias("ano"), "id_municipio", C.state_of_id("id_municipio").alias("sigla_uf"),
        "taxa_antes", C.nan_to_null("taxa_alfabetizacao").alias("taxa_depois"),
    )
    corrected = corrections.merge_corrections(published["metas_municipios"], winners, "metas_municipios", corrections.TARGET_ADDRESS)
    compared = results
    for moment, wide in zip(MOMENTS, (published["metas_municipios"], corrected)):
        targets = silver.fact_target(silver.target_history(wide, published["metas_uf"], published["metas_brasil"], config)).where(
            (F.col("nivel_territorial") == "municipio") & (F.col("rede_codigo") == config.municipal_network)
        ).select("id_municipio", "ano_meta", "meta_alfabetizacao")
        compared = compared.withColumn("taxa_alfabetizacao", F.col(f"taxa_{moment}"))
        compared = silver.compare_with_targets(compared, targets, "id_municipio", "municipio_sem_meta", config, carry=())
        compared = compared.drop("taxa_alfabetizacao", "distancia_meta").withColumnsRenamed({
            "meta_alfabetizacao": f"meta_{moment}", "atingiu_meta": f"atingiu_{moment}", "situacao_meta": f"situacao_{moment}"})
    same = F.col("atingiu_antes").eqNullSafe(F.col("atingiu_depois")) & F.col("situacao_antes").eqNullSafe(F.col("situacao_depois"))
    return compared.where(~same).select(*CHANGES.fieldNames())


def run_attainment_stream(
    spark: SparkSession, source_root: str, published_root: str, folders: AttainmentFolders,
    layout: str = "file", max_files: int | None = None, available_now: bool = True,
):
    """Start (or resume from its checkpoint) the stream of the corrections feed
    below ``source_root``, held against the tables below ``published_root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        winners = winning(batch.where(F.col("tabela").isin("municipios", "metas_municipios")))
        write_history(winners, folders.winners, batch_id, WINNERS, winning)
        known = winning(read_paths(spark, history_paths(spark, folders.winners, batch_id + 1), WINNERS))
        touched = read_batches(spark, folders.winners, WINNERS, after=batch_id - 1).select("id_municipio").distinct()
        published = read_tables(spark, published_root, PUBLISHED)
        for name in ("municipios", "metas_municipios"):
            published[name] = published[name].join(touched, "id_municipio", "left_semi")
        changed = changed_rows(published, known.join(touched, "id_municipio", "left_semi"))
        lists = changed.groupBy("id_municipio").agg(F.collect_list(F.struct(*changed.columns)).alias("linhas"))
        entries = touched.join(lists, "id_municipio", "left")  # no rows: the municipality leaves the list
        write_history(entries, folders.entries, batch_id, ENTRIES, newest)

    stream = stream_table(spark, source_root, "retificacoes", layout, max_files)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", folders.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_changes(spark: SparkSession, folders: AttainmentFolders) -> DataFrame:
    """The list as it stands after all batches so far."""
    entries = newest(read_batches(spark, folders.entries, ENTRIES))
    return entries.select(F.explode("linhas").alias("r")).select("r.*")
