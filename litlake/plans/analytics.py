"""Analytical reports over Silver tables.

Each report is a filter, a grouped aggregate (partial aggregation on the map
side, so hot groups are reduced before the shuffle) and, where asked, a
sort. Percentages and means are unweighted unless a name says 'ponderada'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.config import DEFAULT, LiteracyConfig
from litlake.functions import columns as C
from litlake.operators.ranking import share_of_total, top_k
from litlake.operators.sets import period_pair
from litlake.plans.silver import compare_with_targets


def _comparable(comparison: DataFrame, year: int | None) -> DataFrame:
    df = comparison.where(F.col("situacao_meta") == "comparavel")
    return df if year is None else df.where(F.col("ano") == year)


def attainment_by_region(comparison: DataFrame, year: int = 2024) -> DataFrame:
    """Share of comparable municipalities that met the year's target, per
    region, with mean rate and mean gap. NULL attainment counts in the
    denominator only."""
    agg = _comparable(comparison, year).groupBy("regiao").agg(
        F.count("*").alias("municipios"),
        C.count_where(F.col("atingiu_meta")).alias("atingiram"),
        F.avg("taxa_alfabetizacao").alias("taxa_media"),
        F.avg("distancia_meta").alias("distancia_media"),
    )
    return agg.select(
        "regiao",
        "municipios",
        "atingiram",
        C.round1(C.percent(F.col("atingiram"), F.col("municipios"))).alias("percentual"),
        C.round1("taxa_media").alias("taxa_media"),
        C.round1("distancia_media").alias("distancia_media"),
    ).orderBy(F.col("percentual").desc_nulls_last(), F.col("regiao").asc_nulls_last())


def attainment_by_state(comparison: DataFrame, year: int = 2024) -> DataFrame:
    """Share of comparable municipalities that met the year's target, per
    state."""
    agg = _comparable(comparison, year).groupBy("sigla_uf").agg(
        F.count("*").alias("municipios"),
        C.count_where(F.col("atingiu_meta")).alias("atingiram"),
    )
    return agg.select(
        "sigla_uf",
        C.region_of_state("sigla_uf").alias("regiao"),
        "municipios",
        "atingiram",
        C.round1(C.percent(F.col("atingiram"), F.col("municipios"))).alias("percentual"),
    ).orderBy(F.col("percentual").desc_nulls_last(), F.col("sigla_uf").asc_nulls_last())


def band_distribution(students: DataFrame, year: int = 2024) -> DataFrame:
    """Valid students of a year per proximity band, with share of the total
    and mean score. Unweighted. The share is taken after aggregating, over at
    most five rows."""
    agg = (
        students.where((F.col("ano") == year) & F.col("aluno_valido"))
        .groupBy("faixa_proximidade")
        .agg(F.count("*").alias("alunos"), F.avg("proficiencia").alias("proficiencia_media"))
    )
    shared = share_of_total(agg, "alunos", "percentual")
    return shared.select(
        "faixa_proximidade",
        "alunos",
        C.round1("percentual").alias("percentual"),
        C.round1("proficiencia_media").alias("proficiencia_media"),
    ).orderBy(F.col("proficiencia_media").asc_nulls_last(), F.col("faixa_proximidade"))


def furthest_from_target(comparison: DataFrame, year: int = 2024, k: int = 30) -> DataFrame:
    """The k comparable results of a year furthest below their target, by
    unrounded gap (NULL last, ties by id), then rounded for display."""
    rows = top_k(
        _comparable(comparison, year),
        [F.col("distancia_meta").asc_nulls_last(), F.col("id_municipio").asc_nulls_last()],
        k,
    )
    return rows.select(
        "id_municipio",
        "sigla_uf",
        "regiao",
        C.round1("taxa_alfabetizacao").alias("taxa_realizada"),
        C.round1("meta_alfabetizacao").alias("meta"),
        C.round1("distancia_meta").alias("distancia"),
    )


def year_over_year(indicator: DataFrame, network: str = "3", first: int = 2023, second: int = 2024) -> DataFrame:
    """Mean network rate per state in two years and its change (taken before
    rounding), for states with both years, largest rise first."""
    means = (
        indicator.where((F.col("rede_codigo") == network) & F.col("ano").isin(first, second))
        .groupBy("sigla_uf", "ano")
        .agg(F.avg("taxa_alfabetizacao").alias("taxa"))
        .where(F.col("taxa").isNotNull())
    )
    paired = period_pair(means, "sigla_uf", "ano", "taxa", first, second, "t1", "t2")
    return paired.select(
        "sigla_uf",
        C.round1("t1").alias(f"taxa_{first}"),
        C.round1("t2").alias(f"taxa_{second}"),
        C.round1(F.col("t2") - F.col("t1")).alias("variacao"),
        (F.col("t2") - F.col("t1")).alias("_exact"),
    ).orderBy(F.col("_exact").desc(), F.col("sigla_uf").asc_nulls_last()).drop("_exact")


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per reason with distinct municipalities and states."""
    return (
        quarantine.groupBy("motivo_quarentena")
        .agg(
            F.count("*").alias("linhas"),
            F.count_distinct("id_municipio").alias("municipios"),
            F.count_distinct("sigla_uf").alias("ufs"),
        )
        .orderBy(F.col("linhas").desc(), F.col("motivo_quarentena"))
    )


def status_composition(comparison: DataFrame) -> DataFrame:
    """Rows and distinct municipalities per target status."""
    return (
        comparison.groupBy("situacao_meta")
        .agg(F.count("*").alias("linhas"), F.count_distinct("id_municipio").alias("municipios"))
        .orderBy(F.col("linhas").desc(), F.col("situacao_meta"))
    )


def status_summary(comparison: DataFrame) -> DataFrame:
    """Per status: rows, distinct municipalities and rows that attained the
    target. One pass yields both the status composition and, from the
    comparable row, the attainment rate."""
    return comparison.groupBy("situacao_meta").agg(
        F.count("*").alias("linhas"),
        F.count_distinct("id_municipio").alias("municipios"),
        C.count_where(F.col("atingiu_meta")).alias("atingiram"),
    ).orderBy(F.col("linhas").desc(), F.col("situacao_meta"))


def attainment_rate(comparison: DataFrame) -> DataFrame:
    """Attained and comparable rows over all years, and the percentage (0.0
    when nothing is comparable)."""
    agg = _comparable(comparison, None).agg(
        C.count_where(F.col("atingiu_meta")).alias("atingiram"),
        F.count("*").alias("comparaveis"),
    )
    pct = F.coalesce(C.round1(C.percent(F.col("atingiram"), F.col("comparaveis"))), F.lit(0.0))
    return agg.select("atingiram", "comparaveis", pct.alias("percentual"))


def weighted_rate(students: DataFrame) -> DataFrame:
    """Naive literacy rate over all rows beside the rate over valid students
    weighted by their sampling weight, and the difference."""
    valid = F.coalesce(F.col("aluno_valido"), F.lit(False))
    literate = F.coalesce(F.col("alfabetizado"), F.lit(False))
    agg = students.agg(
        C.count_where(literate).alias("_lit"),
        F.count("*").alias("_rows"),
        F.sum(F.when(valid & literate, F.col("peso_aluno"))).alias("_w_lit"),
        F.sum(F.when(valid, F.col("peso_aluno"))).alias("_w_valid"),
        C.count_where(valid).alias("_n_valid"),
    )
    naive = C.percent(F.col("_lit"), F.col("_rows"))
    weighted = F.when(
        F.col("_n_valid") > 0,
        C.percent(F.coalesce(F.col("_w_lit"), F.lit(0.0)), F.col("_w_valid")),
    )
    return agg.select(naive.alias("taxa_ingenua"), weighted.alias("taxa_ponderada")).withColumn(
        "diferenca", F.col("taxa_ponderada") - F.col("taxa_ingenua")
    )


def _student_measures(prefix_rate: str = "taxa_ponderada") -> list:
    valid = F.coalesce(F.col("aluno_valido"), F.lit(False))
    literate = F.coalesce(F.col("alfabetizado"), F.lit(False))
    w_valid = F.sum(F.when(valid, F.col("peso_aluno")))
    w_lit = F.sum(F.when(valid & literate, F.col("peso_aluno")))
    return [
        F.count("*").alias("alunos"),
        C.count_where(valid).alias("validos"),
        C.percent(F.coalesce(w_lit, F.lit(0.0)), w_valid).alias(prefix_rate),
    ]


def school_rates(students: DataFrame) -> DataFrame:
    """Per school and year: students, valid students, weighted literacy rate
    and mean score of valid students."""
    valid = F.coalesce(F.col("aluno_valido"), F.lit(False))
    return students.groupBy("ano", "id_municipio", "id_escola").agg(
        *_student_measures(),
        F.avg(F.when(valid, F.col("proficiencia"))).alias("proficiencia_media"),
    )


def microdata_vs_published(students: DataFrame, indicator: DataFrame) -> DataFrame:
    """Weighted rate from student microdata beside the published rate, per
    year, municipality and network. Both sides are aggregated before the
    join, so only one row per key crosses the shuffle."""
    micro = students.groupBy("ano", "id_municipio", "rede_codigo").agg(*_student_measures("taxa_microdados"))
    published = indicator.groupBy(
        F.col("ano").alias("_ano"), F.col("id_municipio").alias("_id"), F.col("rede_codigo").alias("_rede")
    ).agg(F.avg("taxa_alfabetizacao").alias("taxa_publicada"))
    joined = micro.join(
        published,
        (micro["ano"] == published["_ano"])
        & (micro["id_municipio"] == published["_id"])
        & (micro["rede_codigo"] == published["_rede"]),
        "left",
    )
    return joined.select(
        "ano", "id_municipio", "rede_codigo", "alunos", "validos", "taxa_microdados", "taxa_publicada",
        (F.col("taxa_microdados") - F.col("taxa_publicada")).alias("diferenca"),
    )


def near_cutoff_by_municipality(students: DataFrame, year: int = 2024) -> DataFrame:
    """Per municipality, valid students of a year just below the cutoff:
    count, share of valid students and weighted count."""
    below = F.col("faixa_proximidade") == "proximo_abaixo"
    agg = (
        students.where((F.col("ano") == year) & F.col("aluno_valido"))
        .groupBy("id_municipio")
        .agg(
            F.count("*").alias("validos"),
            C.count_where(below).alias("proximo_abaixo"),
            F.coalesce(F.sum(F.when(below, F.col("peso_aluno"))), F.lit(0.0)).alias("ponderado"),
        )
    )
    return agg.select(
        "id_municipio", "validos", "proximo_abaixo",
        C.percent(F.col("proximo_abaixo"), F.col("validos")).alias("percentual"), "ponderado",
    )


def balanced_panel(indicator: DataFrame, network: str = "3", first: int = 2023, second: int = 2024) -> DataFrame:
    """Municipalities with a network rate in both years, with both rates and
    the change. Repeated or conflicting rows of a year are averaged."""
    rate = lambda year: F.avg(F.when(F.col("ano") == year, F.col("taxa_alfabetizacao"))).alias(f"taxa_{year}")
    paired = (
        indicator.where((F.col("rede_codigo") == network) & F.col("taxa_alfabetizacao").isNotNull()
                        & F.col("ano").isin(first, second) & F.col("id_municipio").isNotNull())
        .groupBy("id_municipio")
        .agg(rate(first), rate(second))
        .where(F.col(f"taxa_{first}").isNotNull() & F.col(f"taxa_{second}").isNotNull())
    )
    return paired.select(
        "id_municipio",
        C.state_of_id("id_municipio").alias("sigla_uf"),
        C.region_of_id("id_municipio").alias("regiao"),
        f"taxa_{first}",
        f"taxa_{second}",
        (F.col(f"taxa_{second}") - F.col(f"taxa_{first}")).alias("variacao"),
    )


def stalled_municipalities(panel: DataFrame) -> DataFrame:
    """Per state, panel municipalities whose rate did not rise."""
    agg = panel.where(F.col("sigla_uf").isNotNull()).groupBy("sigla_uf").agg(
        F.count("*").alias("no_painel"),
        C.count_where(F.col("variacao") <= 0).alias("estagnados"),
    )
    return agg.select(
        "sigla_uf", "no_painel", "estagnados",
        C.percent(F.col("estagnados"), F.col("no_painel")).alias("percentual"),
    ).orderBy(F.col("percentual").desc(), F.col("sigla_uf"))


def dispersion_by_state(indicator: DataFrame, network: str = "3") -> DataFrame:
    """Spread of network rates among a state's municipalities per year."""
    return (
        indicator.where((F.col("rede_codigo") == network) & F.col("taxa_alfabetizacao").isNotNull()
                        & F.col("sigla_uf").isNotNull())
        .groupBy("sigla_uf", "ano")
        .agg(
            F.count("*").alias("municipios"),
            F.avg("taxa_alfabetizacao").alias("media"),
            F.stddev_samp("taxa_alfabetizacao").alias("desvio"),
            F.min("taxa_alfabetizacao").alias("minimo"),
            F.max("taxa_alfabetizacao").alias("maximo"),
        )
    )


def indicator_with_coverage(indicator: DataFrame, resolved_targets: DataFrame, network: str = "3") -> DataFrame:
    """Every conformed result row with a flag telling whether its
    municipality-year has a published municipal-network target.

    The published (id, year) pairs are unique in the resolved targets, so a
    left join on them neither drops nor multiplies result rows."""
    published = resolved_targets.where(
        (F.col("nivel_territorial") == "municipio")
        & (F.col("rede_codigo") == network)
        & F.col("meta_alfabetizacao").isNotNull()
    ).select(F.col("id_municipio").alias("_id"), F.col("ano_meta").alias("_ano"), F.lit(True).alias("_has"))
    joined = indicator.join(
        published, (indicator["id_municipio"] == published["_id"]) & (indicator["ano"] == published["_ano"]), "left"
    )
    return joined.select(
        "ano", "id_municipio", "sigla_uf", "regiao", "rede_codigo", "taxa_alfabetizacao", "media_portugues",
        "tem_distribuicao_nivel", F.coalesce(F.col("_has"), F.lit(False)).alias("tem_meta"),
    )


def target_vs_result_state(state_indicator: DataFrame, resolved_targets: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Each state's public-network result against the state's resolved
    target for the same year."""
    net = config.state_network
    results = state_indicator.where(F.col("rede_codigo") == net).select("ano", "sigla_uf", "regiao", "taxa_alfabetizacao")
    targets = resolved_targets.where(
        (F.col("nivel_territorial") == "uf") & (F.col("rede_codigo") == net)
    ).select("sigla_uf", "ano_meta", "meta_alfabetizacao")
    out = compare_with_targets(results, targets, "sigla_uf", "uf_sem_meta", config, carry=())
    return out.select(
        F.col("ano").cast("int").alias("ano"), "sigla_uf", "regiao", "taxa_alfabetizacao", "meta_alfabetizacao",
        "distancia_meta", "atingiu_meta", "situacao_meta",
    )


def score_quantiles_by_state(students: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of valid students' scores per state and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so a state
    holding a large share of students is summarised partially on every
    executor; with accuracy A the rank error is at most 1/A of the group."""
    q = F.percentile_approx("proficiencia", [0.25, 0.5, 0.75], accuracy)
    agg = (
        students.where(F.col("aluno_valido") & F.col("proficiencia").isNotNull())
        .groupBy("ano", "sigla_uf")
        .agg(F.count("*").alias("alunos"), q.alias("_q"))
    )
    return agg.select(
        "ano", "sigla_uf", "alunos",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def approx_distinct_students(students: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students per state and year beside the exact row
    count. HyperLogLog++ sketches merge across partitions in fixed memory;
    the estimate is capped by the count of non-NULL ids."""
    agg = students.groupBy("ano", "sigla_uf").agg(
        F.count("*").alias("linhas"),
        F.approx_count_distinct("id_aluno", rsd).alias("_est"),
        F.count("id_aluno").alias("_ids"),
    )
    return agg.select("ano", "sigla_uf", "linhas", F.least("_est", "_ids").alias("alunos_distintos"))


def ml_features(indicator: DataFrame, resolved_targets: DataFrame, students: DataFrame, network: str = "3") -> DataFrame:
    """One row per municipality and year with a network result: mean rate
    and score, the previous year's rate, the resolved target and microdata
    aggregates.

    Every input is aggregated to one row per (id_municipio, ano) before it
    is joined, and all joins use that same key, so the planner can keep one
    hash partitioning through the chain instead of reshuffling per join."""
    results = (
        indicator.where(F.col("rede_codigo") == network)
        .groupBy("id_municipio", "ano")
        .agg(F.avg("taxa_alfabetizacao").alias("taxa"), F.avg("media_portugues").alias("media_portugues"))
    )
    previous = results.select("id_municipio", (F.col("ano") + 1).alias("ano"), F.col("taxa").alias("taxa_anterior"))
    targets = resolved_targets.where(
        (F.col("nivel_territorial") == "municipio") & (F.col("rede_codigo") == network)
    ).select("id_municipio", F.col("ano_meta").alias("ano"), F.col("meta_alfabetizacao").alias("meta"))
    valid = F.coalesce(F.col("aluno_valido"), F.lit(False))
    micro = (
        students.where(F.col("rede_codigo") == network)
        .groupBy("id_municipio", "ano")
        .agg(
            *_student_measures("taxa_microdados"),
            C.count_where(valid & (F.col("faixa_proximidade") == "proximo_abaixo")).alias("_below"),
        )
    )
    joined = (
        results.join(previous, ["id_municipio", "ano"], "left")
        .join(targets, ["id_municipio", "ano"], "left")
        .join(micro, ["id_municipio", "ano"], "left")
    )
    return joined.select(
        "id_municipio",
        "ano",
        C.state_of_id("id_municipio").alias("sigla_uf"),
        C.region_of_id("id_municipio").alias("regiao"),
        "taxa",
        "media_portugues",
        "taxa_anterior",
        "meta",
        F.coalesce(F.col("alunos"), F.lit(0)).cast("bigint").alias("alunos"),
        F.coalesce(F.col("validos"), F.lit(0)).cast("bigint").alias("validos"),
        "taxa_microdados",
        C.percent(F.col("_below"), F.col("validos")).alias("pct_proximo_abaixo"),
    )


def attainment_by_level(comparison: DataFrame, year: int = 2024) -> DataFrame:
    """Share of comparable municipalities that met the year's target, per
    published literacy level of the target (NULL level its own group)."""
    agg = _comparable(comparison, year).groupBy("nivel_alfabetizacao").agg(
        F.count("*").alias("municipios"),
        C.count_where(F.col("atingiu_meta")).alias("atingiram"),
        F.avg("distancia_meta").alias("distancia_media"),
    )
    return agg.select(
        "nivel_alfabetizacao", "municipios", "atingiram",
        C.round1(C.percent(F.col("atingiram"), F.col("municipios"))).alias("percentual"),
        C.round1("distancia_media").alias("distancia_media"),
    ).orderBy(F.col("nivel_alfabetizacao").asc_nulls_last())


# Networks whose students together form the public network, by code.
PUBLIC_NETWORK = "5"
PUBLIC_PARTS = ("2", "3")


def microdata_vs_published_state(students: DataFrame, state_indicator: DataFrame) -> DataFrame:
    """Weighted rate from student microdata beside the published state rate,
    per year, state and network. Students of the state and municipal
    networks also count in the public network, as the published public
    rate does. Students are summed per network first; the public network is
    then added up from those few rows."""
    networks = F.when(F.col("rede_codigo").isin(*PUBLIC_PARTS),
                      F.array(F.col("rede_codigo"), F.lit(PUBLIC_NETWORK))).otherwise(F.array(F.col("rede_codigo")))
    valid = F.coalesce(F.col("aluno_valido"), F.lit(False))
    literate = F.coalesce(F.col("alfabetizado"), F.lit(False))
    sums = students.where(F.col("sigla_uf").isNotNull()).groupBy("ano", "sigla_uf", "rede_codigo").agg(
        F.count("*").alias("alunos"),
        C.count_where(valid).alias("validos"),
        F.sum(F.when(valid, F.col("peso_aluno"))).alias("peso"),
        F.sum(F.when(valid & literate, F.col("peso_aluno"))).alias("peso_alfabetizados"),
    )
    micro = sums.withColumn("rede_codigo", F.explode(networks)).groupBy("ano", "sigla_uf", "rede_codigo").agg(
        F.sum("alunos").alias("alunos"),
        F.sum("validos").alias("validos"),
        C.percent(F.coalesce(F.sum("peso_alfabetizados"), F.lit(0.0)), F.sum("peso")).alias("taxa_microdados"),
    )
    published = state_indicator.groupBy(
        F.col("ano").alias("_ano"), F.col("sigla_uf").alias("_uf"), F.col("rede_codigo").alias("_rede")
    ).agg(F.avg("taxa_alfabetizacao").alias("taxa_publicada"))
    joined = micro.join(
        published,
        (micro["ano"] == published["_ano"]) & (micro["sigla_uf"] == published["_uf"])
        & (micro["rede_codigo"] == published["_rede"]),
        "left",
    )
    return joined.select(
        "ano", "sigla_uf", "rede_codigo", "alunos", "validos", "taxa_microdados", "taxa_publicada",
        (F.col("taxa_microdados") - F.col("taxa_publicada")).alias("diferenca"),
    )


def required_yearly_gain(
    indicator: DataFrame, resolved_targets: DataFrame, network: str = "3", base_year: int = 2024, horizon: int = 2030
) -> DataFrame:
    """Per municipality with a base-year network rate: the yearly gain
    needed to reach its resolved target for the horizon year, beside the
    gain observed from the previous year; ``no_ritmo`` tells whether the
    observed gain keeps that pace (NULL when either side is unknown).

    Rates are averaged per municipality and year first (repeated rows count
    once in effect), so every join below is one row per municipality."""
    means = (
        indicator.where((F.col("rede_codigo") == network) & F.col("taxa_alfabetizacao").isNotNull()
                        & F.col("ano").isin(base_year - 1, base_year) & F.col("id_municipio").isNotNull())
        .groupBy("id_municipio")
        .agg(
            F.avg(F.when(F.col("ano") == base_year, F.col("taxa_alfabetizacao"))).alias("taxa_base"),
            F.avg(F.when(F.col("ano") == base_year - 1, F.col("taxa_alfabetizacao"))).alias("taxa_anterior"),
        )
        .where(F.col("taxa_base").isNotNull())
    )
    targets = resolved_targets.where(
        (F.col("nivel_territorial") == "municipio") & (F.col("rede_codigo") == network)
        & (F.col("ano_meta") == horizon)
    ).select("id_municipio", F.col("meta_alfabetizacao").alias("meta_horizonte"))
    joined = means.join(targets, "id_municipio", "left")
    needed = (F.col("meta_horizonte") - F.col("taxa_base")) / F.lit(float(horizon - base_year))
    observed = F.col("taxa_base") - F.col("taxa_anterior")
    return joined.select(
        "id_municipio",
        C.state_of_id("id_municipio").alias("sigla_uf"),
        C.region_of_id("id_municipio").alias("regiao"),
        F.col("taxa_base").alias(f"taxa_{base_year}"),
        F.col("meta_horizonte").alias(f"meta_{horizon}"),
        needed.alias("ganho_anual_necessario"),
        observed.alias("ganho_observado"),
        (observed >= needed).alias("no_ritmo"),
    )
