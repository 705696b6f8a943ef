"""Streaming the corrections feed into Bronze and into daily counts.

The feed is delivered at least once: exact repeats and redeliveries with a
later arrival time occur, and events can be late. Each micro-batch keeps,
per event id, the copy with the earliest arrival, drops ids landed by
earlier batches, and writes the new events and their per-day partial counts
as that batch's output. Landed ids are kept apart in ranges, and a batch
reads only the ranges its own ids fall in, from folders that are merged now and
then, so its cost hardly grows with the history. Nothing is dropped for lateness, landed rows are never
rewritten, and a restart from the checkpoint replays at most the last batch,
whose output is then recognised and skipped.

Files are delivered in arrival order, so the first batch that sees an event
sees its earliest copy; a copy arriving in a later batch never replaces a
landed row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from litlake import schemas
from litlake.sources.tables import stream_table
from litlake.sources.tables import list_folders
from litlake.streaming.sinks import BATCH_COLUMN, history_paths, read_batches, read_merged, read_paths, write_batch, write_history

#: Event ids that share a folder of landed ids.
ID_RANGE = 100_000
RANGE_COLUMN = "faixa"
DAILY_SCHEMA = (
    StructType().add("dia", DateType()).add("tipo", StringType()).add("eventos", LongType())
    .add("atraso_maximo_horas", DoubleType())
)

EVENT_COLUMNS = schemas.BRONZE["retificacoes"].fieldNames()


@dataclass(frozen=True)
class CorrectionsFolders:
    """Where one corrections stream keeps its state and output."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def landed(self) -> str:
        return f"{self.root}/bronze_streaming/retificacoes"

    @property
    def ids(self) -> str:
        return f"{self.root}/ids"

    @property
    def daily(self) -> str:
        return f"{self.root}/diario"


def earliest_copies(events: DataFrame) -> DataFrame:
    """One row per event id: the copy with the earliest arrival time."""
    best = F.min_by(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), F.col("recebido_em"))
    return events.groupBy("id_evento").agg(best.alias("e")).select("e.*")


def daily_partials(events: DataFrame) -> DataFrame:
    """Per publication day (UTC) and type: events and the worst delay in
    hours. Mergeable: counts add up and maxima take the max."""
    delay_hours = (F.unix_micros("recebido_em") - F.unix_micros("publicado_em")) / F.lit(3.6e9)
    # The UTC calendar day, independent of the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("publicado_em") / F.lit(86_400_000_000)).cast("int"))
    return events.groupBy(utc_day.alias("dia"), "tipo").agg(
        F.count("*").alias("eventos"), F.max(delay_hours).alias("atraso_maximo_horas"))


def landed_ids(spark: SparkSession, folder: str, ranges: list[int], before: int) -> DataFrame:
    """Ids landed by batches before one, from the folders of some id ranges only."""
    wanted = {f"{RANGE_COLUMN}={r}" for r in ranges}
    paths = [f"{path}/{name}" for path in history_paths(spark, folder, before)
             for name in list_folders(spark, path) if name in wanted]
    return read_paths(spark, paths, StructType().add("id_evento", LongType())).select("id_evento")


def _process(folders: CorrectionsFolders):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        id_range = F.floor(F.col("id_evento") / ID_RANGE)
        ranges = [r[0] for r in batch.where("id_evento IS NOT NULL").select(id_range).distinct().collect()]
        known = landed_ids(spark, folders.ids, ranges, batch_id)
        new = earliest_copies(batch).join(known, "id_evento", "left_anti").select(*EVENT_COLUMNS).persist()
        try:
            write_batch(new, folders.landed, batch_id)
            ids = new.select("id_evento", id_range.alias(RANGE_COLUMN))
            write_history(ids, folders.ids, batch_id, ids.schema, lambda rows: rows, [RANGE_COLUMN])
            write_batch(daily_partials(new), folders.daily, batch_id)
        finally:
            new.unpersist()

    return handle


def run_corrections_stream(
    spark: SparkSession,
    source_root: str,
    folders: CorrectionsFolders,
    layout: str = "file",
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start (or resume from its checkpoint) the corrections stream. With
    ``available_now`` it processes everything present and stops."""
    stream = stream_table(spark, source_root, "retificacoes", layout, max_files)
    writer = stream.writeStream.foreachBatch(_process(folders)).option("checkpointLocation", folders.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def landed_events(spark: SparkSession, folders: CorrectionsFolders) -> DataFrame:
    """The landed table: every distinct event once, all thirteen columns."""
    return read_merged(spark, folders.landed, schemas.BRONZE["retificacoes"]).select(*EVENT_COLUMNS)


def daily_counts(spark: SparkSession, folders: CorrectionsFolders) -> DataFrame:
    """Corrections per publication day and type, merged over batches."""
    df = read_batches(spark, folders.daily, DAILY_SCHEMA)
    return df.groupBy("dia", "tipo").agg(
        F.sum("eventos").cast("bigint").alias("eventos"),
        F.max("atraso_maximo_horas").alias("atraso_maximo_horas"),
    ).orderBy("dia", "tipo")


__all__ = ["CorrectionsFolders", "run_corrections_stream", "landed_events", "daily_counts", "BATCH_COLUMN"]
