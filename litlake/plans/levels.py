"""Estimating the distribution over proficiency levels where none was published."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.config import DEFAULT, LiteracyConfig
from litlake.plans.models import is_train


def _terms(config: LiteracyConfig) -> list[Column]:
    """Rate and mean score, about 1 in size, up to their products."""
    rate = F.least(F.greatest(F.col("taxa"), F.lit(0.0)), F.lit(100.0)) / 100
    mean = (F.col("media") - config.cutoff) / 100
    return [F.lit(1.0), rate, mean, rate * rate, rate * mean, mean * mean]


def level_distribution_estimate(indicator: DataFrame, config: LiteracyConfig = DEFAULT) -> DataFrame:
    """The percentage of students in each level, estimated from a result's rate
    and mean score, for every year alike.

    A least-squares fit per level on results that have all levels, of
    municipalities whose id ends in 2 to 9. Its sums are one aggregate over the
    results, so only those few numbers reach the driver. Negative estimates
    become 0 and the rest is scaled to 100. Without a result to learn from, all
    levels get the same share."""
    levels = [f"nivel_{i}" for i in range(len(config.level_columns))]
    keys = ["ano", "id_municipio", "serie", "rede_codigo"]
    results = indicator.groupBy(*keys).agg(
        F.avg("taxa_alfabetizacao").alias("taxa"), F.avg("media_portugues").alias("media"),
        *[F.avg(c).alias(name) for c, name in zip(config.level_columns, levels)],
    ).where("taxa is not null and media is not null")
    complete = " and ".join(f"{name} is not null" for name in levels)
    terms = _terms(config)
    products = [F.sum(a * b) for a in terms for b in [*terms, *map(F.col, levels)]]
    learned = results.where((F.col("ano") == config.level_year) & is_train()).where(complete)
    sums = learned.agg(*[p.alias(f"s{i}") for i, p in enumerate(products)]).first()
    if sums[0] is None:
        estimates = [F.lit(1.0) for _ in levels]
    else:
        table = np.array(sums, dtype=float).reshape(len(terms), -1)
        factors = np.linalg.lstsq(table[:, : len(terms)], table[:, len(terms):], rcond=None)[0]
        estimates = [F.greatest(sum(t * float(f) for t, f in zip(terms, column)), F.lit(0.0)) for column in factors.T]
    raw = results.select(*keys, "taxa", "media", F.array(*estimates).alias("partes"))
    total = F.aggregate("partes", F.lit(0.0), lambda a, b: a + b)
    share = lambda i: F.coalesce(F.try_divide(100 * F.col("partes")[i], total), F.lit(100 / len(levels)))
    return raw.select(*keys, "taxa", "media", *[share(i).alias(name) for i, name in enumerate(levels)])
