"""Silver builders: conform raw tables into typed dimensions and facts.

All builders are lazy DataFrame plans. Row-wise conforming (facts) is a
single projection with no shuffle; only the territory dimension (distinct),
the resolved targets (latest vintage per key) and the target comparison
(one join) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake import schemas
from litlake.config import DEFAULT, LiteracyConfig
from litlake.functions import codes
from litlake.functions import columns as C
from litlake.operators.ranking import latest_per_group
from litlake.operators.reshape import union_by_name, unpivot_prefixed
from litlake.operators.schema import align_columns, enforce_schema


def territory_columns(id_col: str = "id_municipio") -> list:
    """codigo_uf, sigla_uf and regiao derived from a municipality id."""
    return [
        C.state_code(id_col).alias("codigo_uf"),
        C.state_of_id(id_col).alias("sigla_uf"),
        C.region_of_id(id_col).alias("regiao"),
    ]


def decode_network(code_col: str = "rede") -> list:
    """rede_codigo (the code as text) and rede_nome; an unknown code is kept
    with a NULL name."""
    code = F.col(code_col).cast("string")
    return [code.alias("rede_codigo"), C.network_name(code).alias("rede_nome")]


def dim_territory(municipal_results: DataFrame) -> DataFrame:
    """One row per distinct municipality id (exact text), with state code,
    state, region and an always-NULL name, sorted by id."""
    ids = municipal_results.select("id_municipio").distinct()
    out = ids.select(
        "id_municipio",
        *territory_columns(),
        F.lit(None).cast("string").alias("nome_municipio"),
    ).orderBy(F.col("id_municipio").asc_nulls_last())
    return enforce_schema(out, schemas.SILVER["dim_territorio"])


def dim_network(spark: SparkSession) -> DataFrame:
    """The seven network codes with name and description."""
    rows = [(code, codes.NETWORK_NAMES[code], codes.NETWORK_DESCRIPTIONS[code]) for code in codes.NETWORK_NAMES]
    return spark.createDataFrame(rows, schemas.SILVER["dim_rede"])


def _indicator_measures(df: DataFrame, config: LiteracyConfig) -> list:
    levels = [c for c in config.level_columns if c in df.columns]
    conformed = [C.nan_to_null(c) for c in levels]
    return [
        C.nan_to_null("taxa_alfabetizacao").alias("taxa_alfabetizacao"),
        C.nan_to_null("media_portugues").alias("media_portugues"),
        F.coalesce(*conformed, F.lit(None)).isNotNull().alias("tem_distribuicao_nivel"),
        *[value.alias(name) for name, value in zip(levels, conformed)],
    ]


def fact_indicator_municipality(municipios: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Every municipal result row with territory, decoded network and the
    level-distribution flag. Row count unchanged; one projection."""
    out = municipios.select(
        C.to_int("ano").alias("ano"),
        "id_municipio",
        *territory_columns(),
        "serie",
        *decode_network(),
        *_indicator_measures(municipios, config),
    )
    return enforce_schema(out, schemas.SILVER["fato_indicador_municipio"])


def fact_indicator_state(alfabetizacao: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Every state result row with region, decoded network and the
    level-distribution flag. One projection."""
    out = alfabetizacao.select(
        C.to_int("ano").alias("ano"),
        "sigla_uf",
        C.region_of_state("sigla_uf").alias("regiao"),
        "serie",
        *decode_network(),
        *_indicator_measures(alfabetizacao, config),
    )
    return enforce_schema(out, schemas.SILVER["fato_indicador_uf"])


def proximity_band(distance, config: LiteracyConfig = DEFAULT):
    """Band of a distance from the cutoff; a NULL distance is 'nao_avaliado'."""
    w = config.band_width
    return (
        F.when(distance.isNull(), "nao_avaliado")
        .when(distance < -w, "muito_abaixo")
        .when(distance < 0, "proximo_abaixo")
        .when(distance < w, "proximo_acima")
        .otherwise("muito_acima")
    )


def fact_student(alunos: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Every student test with territory, network, three-valued validity
    flags, distance from the cutoff and proximity band. Absent students are
    kept. One projection, no shuffle."""
    present = C.text_flag("presenca", config.flag_true)
    completed = C.text_flag("preenchimento_caderno", config.flag_true)
    score = C.nan_to_null("proficiencia")
    distance = score - F.lit(config.cutoff)
    out = alunos.select(
        C.to_int("ano").alias("ano"),
        "id_aluno",
        "id_municipio",
        "id_escola",
        *territory_columns(),
        "serie",
        "caderno",
        *decode_network(),
        present.alias("presente"),
        completed.alias("prova_preenchida"),
        (present & completed).alias("aluno_valido"),
        C.text_flag("alfabetizado", config.flag_true).alias("alfabetizado"),
        score.alias("proficiencia"),
        distance.alias("distancia_corte"),
        proximity_band(distance, config).alias("faixa_proximidade"),
        C.nan_to_null("peso_aluno").alias("peso_aluno"),
    )
    return enforce_schema(out, schemas.SILVER["fato_aluno"])


_TARGET_COLUMNS = list(schemas.SILVER["fato_meta"].fieldNames())


def _target_rows(wide: DataFrame, level: str, config: LiteracyConfig) -> DataFrame:
    """One territorial level's wide targets in long form."""
    long = unpivot_prefixed(wide, config.target_prefix, "ano_meta", "meta_alfabetizacao")
    code = C.network_code_of_name("rede")
    has = set(wide.columns)
    out = long.select(
        F.lit(level).alias("nivel_territorial"),
        C.to_int("ano").alias("safra"),
        F.col("ano_meta").cast("int").alias("ano_meta"),
        (F.col("id_municipio") if level == "municipio" and "id_municipio" in has else F.lit(None).cast("string")).alias("id_municipio"),
        (F.col("sigla_uf") if level == "uf" and "sigla_uf" in has else F.lit(None).cast("string")).alias("sigla_uf"),
        code.alias("rede_codigo"),
        C.network_name(code).alias("rede_nome"),
        C.nan_to_null("meta_alfabetizacao").alias("meta_alfabetizacao"),
        (C.nan_to_null("taxa_alfabetizacao") if "taxa_alfabetizacao" in has else F.lit(None).cast("double")).alias("taxa_alfabetizacao"),
        (C.nan_to_null("percentual_participacao") if "percentual_participacao" in has else F.lit(None).cast("double")).alias("percentual_participacao"),
        (C.integer_part("nivel_alfabetizacao") if level == "municipio" and "nivel_alfabetizacao" in has else F.lit(None).cast("int")).alias("nivel_alfabetizacao"),
    )
    return align_columns(out, _TARGET_COLUMNS)


def target_history(
    metas_municipios: DataFrame,
    metas_uf: DataFrame,
    metas_brasil: DataFrame,
    config: LiteracyConfig = DEFAULT,
) -> DataFrame:
    """Every published vintage of the three levels in long form: one row per
    wide row and target year, NULL targets kept, repeats kept."""
    frames = [
        _target_rows(metas_municipios, "municipio", config),
        _target_rows(metas_uf, "uf", config),
        _target_rows(metas_brasil, "brasil", config),
    ]
    return enforce_schema(union_by_name(frames), schemas.SILVER["fato_meta"])


TARGET_KEY = ["nivel_territorial", "id_municipio", "sigla_uf", "rede_codigo", "ano_meta"]
TARGET_ORDER = ["safra", "meta_alfabetizacao", "taxa_alfabetizacao", "percentual_participacao", "nivel_alfabetizacao"]


def fact_target(history: DataFrame) -> DataFrame:
    """Resolved targets: per level, entity, network and target year, the
    whole row of the newest vintage, even when its target is NULL. Ties at
    that vintage go to the greatest target, then rate, participation and
    level, NULL lowest."""
    latest = latest_per_group(history, TARGET_KEY, TARGET_ORDER)
    out = latest.withColumn("rede_nome", C.network_name("rede_codigo"))
    return enforce_schema(out, schemas.SILVER["fato_meta"])


def compare_with_targets(
    results: DataFrame,
    targets: DataFrame,
    entity: str,
    missing_status: str,
    config: LiteracyConfig = DEFAULT,
    carry: tuple[str, ...] = ("nivel_alfabetizacao",),
) -> DataFrame:
    """Attach the resolved target of the same entity and year to each result
    row, with gap, three-valued attainment and status.

    ``targets`` holds at most one row per (entity, target year). They are
    folded into one row per entity holding a year -> target map, bounded by
    the number of target columns, so a single left join on the entity both
    looks up the year's target and tells whether the entity has any target
    row at all. Results are never multiplied or dropped.
    """
    entries = F.struct(
        F.col("ano_meta").alias("key"),
        F.struct(F.col("meta_alfabetizacao").alias("meta"), *[F.col(c) for c in carry]).alias("value"),
    )
    by_entity = (
        targets.where(F.col(entity).isNotNull() & F.col("ano_meta").isNotNull())
        .groupBy(F.col(entity).alias("_entity"))
        .agg(F.map_from_entries(F.collect_list(entries)).alias("_targets"))
    )
    joined = results.join(by_entity, results[entity] == by_entity["_entity"], "left")
    found = F.try_element_at(F.col("_targets"), F.col("ano"))
    meta = found["meta"]
    gap = F.col("taxa_alfabetizacao") - meta
    status = (
        F.when(F.col("ano") < config.first_target_year, "ano_base")
        .when(meta.isNotNull(), "comparavel")
        .when(F.col("_entity").isNotNull(), "meta_nao_publicada")
        .otherwise(missing_status)
    )
    return joined.select(
        *results.columns,
        meta.alias("meta_alfabetizacao"),
        *[found[c].alias(c) for c in carry],
        gap.alias("distancia_meta"),
        (gap >= 0).alias("atingiu_meta"),
        status.alias("situacao_meta"),
    )


def target_vs_result(indicator: DataFrame, resolved_targets: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Each municipal-network result row with that municipality's resolved
    municipal-network target for the same year. State and national targets
    are never compared here."""
    net = config.municipal_network
    results = indicator.where(F.col("rede_codigo") == net).select(
        "ano", "id_municipio", "codigo_uf", "sigla_uf", "regiao", "rede_codigo", "rede_nome",
        "taxa_alfabetizacao", "media_portugues",
    )
    targets = resolved_targets.where(
        (F.col("nivel_territorial") == "municipio") & (F.col("rede_codigo") == net)
    ).select("id_municipio", "ano_meta", "meta_alfabetizacao", "nivel_alfabetizacao")
    out = compare_with_targets(results, targets, "id_municipio", "municipio_sem_meta", config)
    return enforce_schema(out, schemas.SILVER["meta_vs_resultado"])


def quarantine_rows(comparison: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """Copies of target-versus-result rows with an anomalous status, with
    the reason and origin. The rows also stay in the source table."""
    reasons = config.quarantine_reasons
    out = comparison.where(F.col("situacao_meta").isin(*reasons)).select(
        *comparison.columns,
        C.lookup(reasons, "situacao_meta").alias("motivo_quarentena"),
        F.lit(config.quarantine_origin).alias("origem"),
    )
    return enforce_schema(out, schemas.SILVER["quarentena"])


def build_silver(spark: SparkSession, bronze: dict[str, DataFrame], config: LiteracyConfig = DEFAULT) -> dict[str, DataFrame]:
    """Six Bronze inputs -> eight lazy Silver tables (the dictionary is not
    read)."""
    indicator = fact_indicator_municipality(bronze["municipios"], config)
    targets = fact_target(target_history(bronze["metas_municipios"], bronze["metas_uf"], bronze["metas_brasil"], config))
    comparison = target_vs_result(indicator, targets, config)
    return {
        "dim_territorio": dim_territory(bronze["municipios"]),
        "dim_rede": dim_network(spark),
        "fato_indicador_municipio": indicator,
        "fato_indicador_uf": fact_indicator_state(bronze["alfabetizacao"], config),
        "fato_aluno": fact_student(bronze["alunos"], config),
        "fato_meta": targets,
        "meta_vs_resultado": comparison,
        "quarentena": quarantine_rows(comparison, config),
    }
