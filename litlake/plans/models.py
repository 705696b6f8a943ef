"""Models over municipal features, trained with pyspark.ml.

The model frame (one row per municipality) is persisted: the optimiser
passes over the training rows many times and the held-out rows are scored
afterwards, and without it every pass would recompute the whole lineage
from the raw files. It is a cache, not a lineage cut: a lost block is
recomputed from the lineage. Features use only information available before
the predicted year: the
previous year's municipal-network rate and mean score and the targets and
levels published in the earlier vintage. Train and test split on the last
character of the municipality id, so the split is stable across runs and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.operators.ranking import global_rank

TEST_SUFFIXES = ("0", "1")


def is_test(id_col: str = "id_municipio"):
    return F.substring(F.col(id_col), -1, 1).isin(*TEST_SUFFIXES)


def is_train(id_col: str = "id_municipio"):
    return F.substring(F.col(id_col), -1, 1).isin(*[str(d) for d in range(2, 10)])


def prior_year_features(indicator: DataFrame, history: DataFrame, prior_year: int, target_year: int,
                        network: str = "3") -> DataFrame:
    """Per municipality: mean network rate and mean score of the prior year,
    and the prior-year vintage's target for the target year, its level and
    its participation (means over repeated rows)."""
    results = (
        indicator.where((F.col("ano") == prior_year) & (F.col("rede_codigo") == network))
        .groupBy("id_municipio")
        .agg(F.avg("taxa_alfabetizacao").alias("taxa_anterior"), F.avg("media_portugues").alias("media_anterior"))
    )
    vintage = (
        history.where((F.col("nivel_territorial") == "municipio") & (F.col("rede_codigo") == network)
                      & (F.col("safra") == prior_year) & (F.col("ano_meta") == target_year))
        .groupBy("id_municipio")
        .agg(F.avg("meta_alfabetizacao").alias("meta_safra_anterior"),
             F.avg("nivel_alfabetizacao").alias("nivel_safra_anterior"),
             F.avg("percentual_participacao").alias("participacao_safra_anterior"))
    )
    return results.join(vintage, "id_municipio", "left")


FEATURES = ["taxa_anterior", "media_anterior", "meta_safra_anterior", "nivel_safra_anterior",
            "participacao_safra_anterior"]


def _assemble(features: list[str]) -> list:
    filled = [f"{c}_f" for c in features]
    return [
        Imputer(inputCols=features, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ]


def _usable(df: DataFrame, features: list[str]) -> list[str]:
    """Features with at least one non-NULL training value (the imputer
    cannot fill a column that is empty)."""
    counts = df.agg(*[F.count(c).alias(c) for c in features]).first()
    return [c for c in features if counts[c]]


def predict_rate(panel: DataFrame, features: DataFrame) -> DataFrame:
    """Linear regression of the target-year rate on prior-year features;
    predictions for held-out municipalities, clipped to 0-100. The normal
    equations are aggregated in one pass over the training rows."""
    data = panel.select("id_municipio", F.col("taxa_2023").alias("_t23"), F.col("taxa_2024").alias("label")).join(
        features, "id_municipio", "left"
    ).withColumn("taxa_anterior", F.coalesce(F.col("taxa_anterior"), F.col("_t23"))).checkpoint()
    train = data.where(is_train())
    usable = _usable(train, FEATURES)
    model = Pipeline(stages=[*_assemble(usable), LinearRegression(featuresCol="features", labelCol="label",
                                                                  regParam=0.01, solver="normal")]).fit(train)
    scored = model.transform(data.where(is_test()))
    return scored.select(
        "id_municipio", F.col("label").alias("taxa_2024"),
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0)).alias("previsao"),
    )


def miss_risk(comparison: DataFrame, features: DataFrame, year: int = 2024) -> DataFrame:
    """Logistic regression of missing the year's target on the resolved
    target and prior-year features; risk scores for held-out
    municipalities. Fitted by iteratively reweighted least squares: each
    iteration is one pass that aggregates a small normal-equation system,
    so it converges in a handful of jobs."""
    rows = (
        comparison.where((F.col("ano") == year) & (F.col("situacao_meta") == "comparavel")
                         & F.col("atingiu_meta").isNotNull())
        .groupBy("id_municipio")
        .agg(F.max(F.struct("atingiu_meta", "meta_alfabetizacao")).alias("r"))
        .select("id_municipio", "r.atingiu_meta", F.col("r.meta_alfabetizacao").alias("meta"))
    )
    data = rows.join(features, "id_municipio", "left").withColumn(
        "folga", F.col("meta") - F.col("taxa_anterior")
    ).withColumn("label", (~F.col("atingiu_meta")).cast("double")).checkpoint()
    names = ["meta", "folga", *FEATURES]
    train = data.where(is_train())
    usable = _usable(train, names)
    model = Pipeline(stages=[*_assemble(usable), GeneralizedLinearRegression(
        featuresCol="features", labelCol="label", family="binomial", link="logit", regParam=0.01, maxIter=25)]).fit(train)
    scored = model.transform(data.where(is_test()))
    return scored.select("id_municipio", "atingiu_meta", F.col("prediction").alias("risco"))


def intervention_priority(features: DataFrame, resolved_targets: DataFrame, year: int = 2024, network: str = "3") -> DataFrame:
    """Municipalities of a year by their risk of missing the next year's
    target, times the size of their network.

    The model learns from the year before: who missed this year's target, told
    by the rate known then and its distance from that target. It is applied to
    this year's rates and the next target. Where nobody or everybody missed, all
    have the same risk. Municipalities without a rate or target have none, and
    no ``posicao``."""
    target = resolved_targets.where(
        (F.col("nivel_territorial") == "municipio") & (F.col("rede_codigo") == network) & (F.col("ano_meta") == year + 1)
    ).select(F.col("id_municipio").alias("_id"), F.col("meta_alfabetizacao").alias("meta"))
    now = features.where(F.col("ano") == year).drop("meta").join(target, F.col("id_municipio").eqNullSafe(F.col("_id")), "left")
    now = now.select("id_municipio", "sigla_uf", "taxa", "meta", "alunos").withColumn("folga", F.col("meta") - F.col("taxa")).checkpoint()
    missed = (F.col("taxa") < F.col("meta")).cast("double")
    past = features.where((F.col("ano") == year) & missed.isNotNull() & F.col("taxa_anterior").isNotNull()).select(
        missed.alias("label"), F.col("taxa_anterior").alias("taxa"), (F.col("meta") - F.col("taxa_anterior")).alias("folga")).checkpoint()
    seen = past.agg(F.avg("label").alias("share")).first()["share"]
    inputs = VectorAssembler(inputCols=["taxa", "folga"], outputCol="_raw")
    known = now.where("folga is not null")
    if seen is None or seen in (0.0, 1.0):
        scored = known.withColumn("risco", F.lit(0.5 if seen is None else seen))
    else:
        model = Pipeline(stages=[inputs, StandardScaler(inputCol="_raw", outputCol="features", withMean=True), GeneralizedLinearRegression(
            featuresCol="features", labelCol="label", family="binomial", link="logit", regParam=0.01, maxIter=25)]).fit(past)
        scored = model.transform(known).withColumn("risco", F.col("prediction"))
    scored = scored.select("id_municipio", "sigla_uf", "taxa", "meta", "alunos", "risco", (F.col("risco") * F.col("alunos")).alias("prioridade"))
    ranked = global_rank(scored, [F.col("prioridade").desc(), F.col("id_municipio").asc()], "posicao")
    every = ranked.unionByName(now.where("folga is null").drop("folga"), allowMissingColumns=True)
    return every.select(
        "id_municipio", "sigla_uf", F.col("taxa").alias(f"taxa_{year}"), F.col("meta").alias(f"meta_{year + 1}"), "alunos", "risco", "prioridade", "posicao"
    )
