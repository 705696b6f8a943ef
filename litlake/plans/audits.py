"""Following students and published values over time, and checking how well
student data protect the children in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litlake.config import DEFAULT, LiteracyConfig
from litlake.functions import columns as C
from litlake.plans.corrections import ADDRESS

#: What a student reached in a year, lowest first.
STATES = ["sem_registro", "nao_avaliado", "nao_alfabetizado", "alfabetizado"]


def student_transitions(students: DataFrame, first: int = 2023, second: int = 2024) -> DataFrame:
    """Distinct students per pair of states in two years. The best of a
    year's rows counts, so repeated and re-scored tests change nothing."""
    valid = F.coalesce(F.col("aluno_valido"), F.lit(False))
    literate = valid & F.coalesce(F.col("alfabetizado"), F.lit(False))
    reached = F.when(literate, 3).when(valid, 2).otherwise(1)

    def state(year: int):
        best = F.coalesce(F.max(F.when(F.col("ano") == year, reached)), F.lit(0))
        return F.element_at(F.array(*map(F.lit, STATES)), best + 1).alias(f"situacao_{year}")

    known = students.where(F.col("ano").isin(first, second) & F.col("id_aluno").isNotNull())
    pairs = known.groupBy("id_aluno").agg(state(first), state(second))
    return pairs.groupBy(f"situacao_{first}", f"situacao_{second}").agg(F.count("*").alias("alunos"))


def reidentification_risk(students: DataFrame) -> DataFrame:
    """Per municipality and year, the groups of students that share school
    and grade: how many, the smallest, and those with a single child."""
    group = [C.to_int("ano").alias("ano"), "id_municipio", "id_escola", "serie"]
    names = ["ano", "id_municipio", "id_escola", "serie"]
    sizes = students.select(*group, "id_aluno").distinct().groupBy(*names).agg(F.count("*").alias("tamanho"))
    return sizes.groupBy("ano", "id_municipio").agg(
        F.count("*").alias("grupos"),
        F.min("tamanho").alias("menor_grupo"),
        F.count_if(F.col("tamanho") == 1).alias("alunos_isolados"),
        F.sum("tamanho").alias("alunos"),
    )


def published_value_history(results: DataFrame, events: DataFrame) -> DataFrame:
    """Every value of the municipal results with its corrections as versions,
    each valid from its publication until the next one's.

    Version 0 is the value as first published; where rows of one address
    differ, the greatest. Of several corrections published at one moment the
    one with the greatest event id counts."""
    fields = [c for c, kind in results.dtypes if kind == "double"]
    published = results.groupBy(*ADDRESS).agg(*[F.max(C.nan_to_null(c)).alias(c) for c in fields])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("campo"), F.col(c).alias("valor")) for c in fields]))
    first = published.select(*ADDRESS, pairs.alias("v")).select(*ADDRESS, "v.*")
    value = F.when(F.col("tipo") != "remocao", C.nan_to_null("valor"))
    corrections = events.where((F.col("tabela") == "municipios") & F.col("campo").isin(*fields))
    corrections = corrections.groupBy(*ADDRESS, "campo", "publicado_em").agg(
        F.max(F.struct("id_evento", value.alias("valor"))).alias("e"))
    known = corrections.join(published.select(*ADDRESS), ADDRESS, "left_semi")
    versions = first.select(
        *ADDRESS, "campo", "valor", F.lit(None).cast("timestamp").alias("valido_de"), F.lit(None).cast("bigint").alias("id_evento")
    ).unionByName(known.select(*ADDRESS, "campo", "e.valor", F.col("publicado_em").alias("valido_de"), "e.id_evento"))
    order = Window.partitionBy(*ADDRESS, "campo").orderBy(F.col("valido_de").asc_nulls_first())
    return versions.select(
        *ADDRESS, "campo", (F.row_number().over(order) - 1).alias("versao"), "valor",
        "valido_de", F.lead("valido_de").over(order).alias("valido_ate"), "id_evento",
    )


def target_vs_result_national(
    national: DataFrame, resolved_targets: DataFrame, students: DataFrame, config: LiteracyConfig = DEFAULT
) -> DataFrame:
    """The national public-network rate of each year against the target for
    that year, beside the rate that student microdata give."""
    targets = resolved_targets.where((F.col("nivel_territorial") == "brasil") & (F.col("rede_codigo") == "5"))
    targets = targets.groupBy(F.col("ano_meta").alias("ano")).agg(F.max("meta_alfabetizacao").alias("meta_alfabetizacao"))
    valid = F.coalesce(F.col("aluno_valido"), F.lit(False))
    literate = valid & F.coalesce(F.col("alfabetizado"), F.lit(False))
    weight = lambda rows: F.sum(F.when(rows, F.col("peso_aluno")))
    rates = students.where(F.col("rede_codigo").isin("2", "3")).groupBy("ano").agg(
        C.percent(F.coalesce(weight(literate), F.lit(0.0)), weight(valid)).alias("taxa_microdados"))
    rows = national.where(C.network_code_of_name("rede") == "5")
    rows = rows.select(C.to_int("ano").alias("ano"), C.nan_to_null("taxa_alfabetizacao").alias("taxa_alfabetizacao"))
    gap = F.col("taxa_alfabetizacao") - F.col("meta_alfabetizacao")
    status = F.when(F.col("ano") < config.first_target_year, "ano_base")
    status = status.when(F.col("meta_alfabetizacao").isNotNull(), "comparavel").otherwise("meta_nao_publicada")
    return rows.join(targets, "ano", "left").join(rates, "ano", "left").select(
        "ano", "taxa_alfabetizacao", "meta_alfabetizacao", gap.alias("distancia_meta"), (gap >= 0).alias("atingiu_meta"),
        status.alias("situacao_meta"), "taxa_microdados",
    )
