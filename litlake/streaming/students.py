"""Running per-municipality student counts and weighted literacy rate.

A stateful streaming aggregation keeps running sums in the state store
(partially aggregated before the shuffle, so a municipality holding a large
share of students does not overload one task). In update mode each
micro-batch emits only the groups it changed; they are written as that
batch's output, and the current table is the newest row per group. Every
COMPACT_EVERY batches that table is written whole, so readers need only it
and the few updates since.
State and progress live in the checkpoint, so a restart continues the
totals without counting a file twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from litlake.functions import columns as C
from litlake.operators.ranking import latest_per_group
from litlake.sources.tables import stream_table
from litlake.streaming.sinks import BATCH_COLUMN, batch_paths, read_batches, read_paths, write_batch

KEYS = ["ano", "id_municipio"]
SUMS = ["alunos", "validos", "peso_validos", "peso_alfabetizados"]
SUMS_SCHEMA = (
    StructType().add("ano", LongType()).add("id_municipio", StringType()).add("alunos", LongType())
    .add("validos", LongType()).add("peso_validos", DoubleType()).add("peso_alfabetizados", DoubleType())
)
#: Batches after which the updates are merged into one table.
COMPACT_EVERY = 20


@dataclass(frozen=True)
class StudentRateFolders:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def updates(self) -> str:
        return f"{self.root}/atualizacoes"

    @property
    def merged(self) -> str:
        return f"{self.root}/consolidado"


def running_sums(students: DataFrame, flag_true: str = "1") -> DataFrame:
    """Mergeable sums per (ano, id_municipio)."""
    valid = C.text_flag("presenca", flag_true) & C.text_flag("preenchimento_caderno", flag_true)
    valid = F.coalesce(valid, F.lit(False))
    literate = F.coalesce(C.text_flag("alfabetizado", flag_true), F.lit(False))
    weight = C.nan_to_null("peso_aluno")
    return students.groupBy(*KEYS).agg(
        F.count("*").alias("alunos"),
        F.count_if(valid).alias("validos"),
        F.sum(F.when(valid, weight)).alias("peso_validos"),
        F.sum(F.when(valid & literate, weight)).alias("peso_alfabetizados"),
    )


def rate_columns() -> list:
    return [
        *KEYS, "alunos", "validos",
        C.percent(F.coalesce(F.col("peso_alfabetizados"), F.lit(0.0)), F.col("peso_validos")).alias("taxa_ponderada"),
    ]


def run_student_stream(
    spark: SparkSession,
    source_root: str,
    folders: StudentRateFolders,
    layout: str = "file",
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the student-rate stream."""
    sums = running_sums(stream_table(spark, source_root, "alunos", layout, max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folders.updates, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            write_batch(current_sums(batch.sparkSession, folders), folders.merged, batch_id)

    writer = (sums.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", folders.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_sums(spark: SparkSession, folders: StudentRateFolders) -> DataFrame:
    """The newest running sums per group: the last merged table and the
    updates after it."""
    merged = batch_paths(spark, folders.merged)
    last = max(merged, default=-1)
    updates = read_batches(spark, folders.updates, SUMS_SCHEMA, after=last)
    if merged:
        updates = updates.unionByName(read_paths(spark, [merged[last]], SUMS_SCHEMA))
    return latest_per_group(updates, KEYS, [BATCH_COLUMN], SUMS)


def current_rates(spark: SparkSession, folders: StudentRateFolders) -> DataFrame:
    """The newest running sums per group, as counts and weighted rate."""
    return current_sums(spark, folders).select(*rate_columns())
