"""What student tests say about certainty, inequality and safe publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litlake.functions import columns as C

#: Territory from the widest level to the narrowest, with its column.
LEVELS = {"regiao": "regiao", "uf": "sigla_uf", "municipio": "id_municipio", "escola": "id_escola"}
RELEASE_KEYS = ["ano", "rede_codigo", "sigla_uf", "id_municipio", "id_escola"]


def _valid() -> Column:
    return F.coalesce(F.col("aluno_valido"), F.lit(False))


def attainment_certainty(features: DataFrame, students: DataFrame, network: str = "3", z: float = 1.96) -> DataFrame:
    """Each municipality's literacy rate from student tests, with its margin of
    error, against the year's target.

    Schools, not students, are the sampling units, as children of one school
    resemble each other. A rate is ``abaixo`` or ``acima`` only if its whole
    interval is; otherwise it is ``incerto``, and NULL where fewer than two
    schools were tested. Students are summed up per school before anything is
    joined; the window then holds a municipality's schools."""
    weight = F.col("peso_aluno")
    literate = F.coalesce(F.col("alfabetizado"), F.lit(False))
    schools = students.where((F.col("rede_codigo") == network) & _valid() & (weight > 0)).groupBy(
        "id_municipio", "ano", "id_escola"
    ).agg(F.sum(weight).alias("peso"), F.sum(F.when(literate, 100 * weight).otherwise(0.0)).alias("soma"))
    own = Window.partitionBy("id_municipio", "ano")
    rest = F.col("soma") - F.col("taxa") * F.col("peso")
    samples = schools.withColumn("taxa", F.sum("soma").over(own) / F.sum("peso").over(own)).groupBy("id_municipio", "ano").agg(
        F.count("*").alias("escolas"), F.first("taxa").alias("taxa"), F.sum("peso").alias("peso"), F.sum(rest * rest).alias("restos"))
    targets = features.where("meta is not null").select("id_municipio", "ano", "sigla_uf", "meta")
    n = F.col("escolas")
    error = F.when(n > 1, F.sqrt(n / F.nullif(n - 1, F.lit(0)) * F.col("restos")) / F.col("peso"))
    rows = targets.join(samples, ["id_municipio", "ano"], "left").withColumn("erro", error)
    low, high = (F.round(F.col("taxa") + side * z * F.col("erro"), 6) for side in (-1, 1))
    verdict = F.when(high < F.col("meta"), "abaixo").when(low >= F.col("meta"), "acima").when(F.col("erro").isNotNull(), "incerto")
    return rows.select(
        "id_municipio", "ano", "sigla_uf", "meta", F.coalesce(n, F.lit(0)).cast("bigint").alias("escolas"),
        F.round("taxa", 6).alias("taxa"), F.round("erro", 6).alias("erro_padrao"),
        low.alias("limite_inferior"), high.alias("limite_superior"), verdict.alias("veredito"),
    )


def inequality_sources(students: DataFrame) -> DataFrame:
    """The weighted variance of each year's scores, split into what lies between
    regions, between a region's states, and so on down to the students of one
    school.

    With W the weight and S the weighted sum of a group's scores, the part of a
    level is the sum of S^2 / W over its groups less that over the groups one
    level up. So every level is added up from the one below; student rows are
    read and shuffled once."""
    weight, score = F.col("peso_aluno"), F.col("distancia_corte")  # the shift keeps squares small
    keys = ["ano", *LEVELS.values()]
    sums = students.where(_valid() & score.isNotNull() & (weight > 0)).groupBy(*keys).agg(
        F.count("*").alias("n_aluno"), F.sum(weight * score * score).alias("q_aluno"),
        F.sum(weight).alias("peso"), F.sum(weight * score).alias("soma"))
    square = F.col("soma") * F.col("soma") / F.col("peso")
    done = ["aluno"]
    for level in reversed(LEVELS):
        keys = keys[:-1]
        carried = [F.sum(c).alias(c) for c in ("peso", "soma", *(f"{kind}_{name}" for name in done for kind in "nq"))]
        sums = sums.groupBy(*keys).agg(F.count("*").alias(f"n_{level}"), F.sum(square).alias(f"q_{level}"), *carried)
        done.append(level)
    wider = {"regiao": square, **{name: F.col(f"q_{above}") for name, above in zip(done, done[1:])}}
    # What rounding leaves where all are equal is no inequality.
    part = {name: F.greatest(F.round((F.col(f"q_{name}") - wider[name]) / F.col("peso"), 9), F.lit(0.0)) for name in done}
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("nivel"), F.col(f"n_{name}").alias("grupos"), part[name].alias("v")) for name in done]))
    total = reduce(Column.__add__, part.values())
    return sums.select("ano", total.alias("total"), rows.alias("r")).select(
        "ano", "r.nivel", "r.grupos", F.round("r.v", 6).alias("variancia"), F.round(C.percent(F.col("r.v"), F.col("total")), 6).alias("percentual"))


def _per_child(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and child, from test rows or from finer groups' children."""
    sums = [F.sum(c).alias(c) for c in ("validos", "peso", "peso_sim", "pontos", "provas")]
    return rows.groupBy(*keys, "id_aluno").agg(F.bool_or("sim").alias("sim"), F.bool_or("nao").alias("nao"), *sums)


def _totals() -> dict[str, Column]:
    """Aggregates over the children of a group."""
    tested = F.count(F.when(F.col("validos") > 0, F.col("id_aluno")))
    return {"alunos": F.count("id_aluno"), "testados": tested, "ha_sim": F.bool_or("sim"), "ha_nao": F.bool_or("nao")} | {
        f"t_{c}": F.sum(c) for c in ("validos", "peso", "peso_sim", "pontos", "provas")}


def student_release(students: DataFrame, smallest: int = 10) -> DataFrame:
    """School results that expose no child. A group is published if at least
    ``smallest`` different children were tested and not all did equally; the
    students of all other groups are pooled one level up, and those left over at
    the end are not published.

    All test rows are shuffled once, to their school. What is kept of that is one
    row for each safe school and the children of the others; only these children
    are read and shuffled again for the wider levels."""
    literate = _valid() & F.coalesce(F.col("alfabetizado"), F.lit(False))
    failed = _valid() & ~F.coalesce(F.col("alfabetizado"), F.lit(True))
    tests = students.select(*RELEASE_KEYS, "id_aluno", "aluno_valido", "alfabetizado", "peso_aluno", "proficiencia")
    measured = tests.repartition(*RELEASE_KEYS).select(
        *RELEASE_KEYS, "id_aluno", literate.alias("sim"), failed.alias("nao"), _valid().cast("int").alias("validos"),
        F.when(_valid(), F.col("peso_aluno")).alias("peso"), F.when(literate, F.col("peso_aluno")).alias("peso_sim"),
        F.when(_valid(), F.col("proficiencia")).alias("pontos"),
        (_valid() & F.col("proficiencia").isNotNull()).cast("int").alias("provas"))
    safe = (F.col("testados") >= smallest) & F.col("ha_sim") & F.col("ha_nao")
    school = Window.partitionBy(*RELEASE_KEYS)
    totals = {name: total.over(school) for name, total in _totals().items()}
    schools = _per_child(measured, RELEASE_KEYS).withColumns(totals | {"primeiro": F.min("id_aluno").over(school)})
    schools = schools.withColumn("segura", safe).where(~F.col("segura") | (F.col("id_aluno") == F.col("primeiro"))).checkpoint()
    released = [schools.where("segura").withColumn("nivel", F.lit("escola"))]
    rest, keys = schools.where("not segura").drop(*totals, "primeiro", "segura"), RELEASE_KEYS[:-1]
    for level in ("municipio", "uf", "brasil"):
        groups = _per_child(rest, keys).groupBy(*keys).agg(*[total.alias(name) for name, total in _totals().items()])
        groups = groups.withColumn("segura", safe).checkpoint()
        released.append(groups.where("segura").withColumn("nivel", F.lit(level)))
        unsafe = groups.where("not segura").select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        rest, keys = rest.join(unsafe, same, "left_semi"), keys[:-1]
    columns = [*RELEASE_KEYS, "nivel", *_totals()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [r.select(*[c for c in columns if c in r.columns]) for r in released])
    return every.select(
        "ano", "rede_codigo", "nivel", *RELEASE_KEYS[2:], "alunos", F.col("t_validos").alias("validos"),
        C.percent(F.coalesce("t_peso_sim", F.lit(0.0)), F.col("t_peso")).alias("taxa_ponderada"),
        F.try_divide("t_pontos", "t_provas").alias("proficiencia_media"))
