"""Grouping municipalities by educational profile.

k-means whose result depends on the rows alone, not on how they are
partitioned: profiles are whole numbers, so sums come out the same in any
order, and starting centres come from a sample chosen by the id's hash.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.functions import columns as C

PROFILE = ["taxa", "taxa_anterior", "pct_proximo_abaixo"]
#: Profiles are kept to this fraction of a unit.
PRECISION = 1_000_000
#: Rows from which starting centres are taken, tries, and passes over all rows.
SAMPLE, TRIES, PASSES = 2000, 20, 100


def starting_centres(points: np.ndarray, groups: int) -> np.ndarray:
    """The best of several k-means runs over a small sample."""
    random = np.random.default_rng(1)
    best, lowest = points[:groups], np.inf
    for _ in range(TRIES):
        centres = points[[random.integers(len(points))]]
        while len(centres) < groups:  # points far from all centres are likelier next ones
            near = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            if not near.any():
                return centres
            centres = np.vstack([centres, points[random.choice(len(points), p=near / near.sum())]])
        for _ in range(PASSES):
            away = ((points[:, None] - centres) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            moved = np.array([points[own == g].mean(axis=0) if (own == g).any() else centres[g] for g in range(groups)])
            if np.array_equal(moved, centres):
                break
            centres = moved
        if away.min(axis=1).sum() < lowest:
            best, lowest = centres, away.min(axis=1).sum()
    return best


def _nearest(centres: list[tuple[int, ...]]) -> Column:
    """The number of the nearest centre; of equally near ones the first."""
    away = [sum((F.col(f"z{i}") - F.lit(c)) * (F.col(f"z{i}") - F.lit(c)) for i, c in enumerate(centre)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(n).alias("n")) for n, d in enumerate(away)]))["n"]


def vulnerability_groups(features: DataFrame, year: int = 2024, groups: int = 5) -> DataFrame:
    """Each municipality of a year with its profile and ``grupo``, from 1, the
    group with the lowest mean rate, to ``groups``; NULL where part of the profile
    is missing. With fewer different profiles there are fewer groups.

    The three values are scaled to mean 0 and standard deviation 1. Every pass
    over the municipalities is one aggregate that returns a row per group."""
    own = features.where(F.col("ano") == year).select("id_municipio", "sigla_uf", *PROFILE)
    fixed = [F.round(C.nan_to_null(c) * PRECISION).cast("long").alias(f"x{i}") for i, c in enumerate(PROFILE)]
    rows = own.select("*", *fixed).checkpoint()
    complete = rows.where(" and ".join(f"x{i} is not null" for i in range(len(PROFILE))))
    exact = lambda i: F.col(f"x{i}").cast("decimal(19,0)")
    sums = [s for i in range(len(PROFILE)) for s in (F.sum(exact(i)).alias(f"s{i}"), F.sum(exact(i) * exact(i)).alias(f"q{i}"))]
    total = complete.agg(F.count("*").alias("n"), *sums).first()
    if not total["n"]:
        return rows.select(*own.columns, F.lit(None).cast("int").alias("grupo"))
    scaled = []
    for i in range(len(PROFILE)):
        mean = Fraction(int(total[f"s{i}"]), total["n"])
        deviation = float(Fraction(int(total[f"q{i}"]), total["n"]) - mean**2) ** 0.5 or 1.0
        scaled.append(F.round((F.col(f"x{i}") - F.lit(float(mean))) / F.lit(deviation) * PRECISION).cast("long").alias(f"z{i}"))
    placed = rows.select("*", *scaled)
    known = placed.where(" and ".join(f"z{i} is not null" for i in range(len(PROFILE))))
    points = [f"z{i}" for i in range(len(PROFILE))]
    sample = known.orderBy(F.xxhash64("id_municipio"), "id_municipio").select(points).limit(SAMPLE).collect()
    centres = [tuple(map(round, c)) for c in starting_centres(np.array(sample, dtype=np.float64), groups).tolist()]
    for _ in range(PASSES):
        sums = known.groupBy(_nearest(centres).alias("n")).agg(F.count("*").alias("rows"), *[F.sum(z).alias(z) for z in points]).collect()
        moved = {r["n"]: tuple(round(Fraction(r[z], r["rows"])) for z in points) for r in sums}
        last, centres = centres, [moved.get(n, centre) for n, centre in enumerate(centres)]
        if centres == last:
            break
    order = sorted(moved, key=lambda n: (centres[n], n))  # the rate comes first in a centre
    numbers = F.create_map(*[F.lit(x) for number, n in enumerate(order, 1) for x in (n, number)])
    group = F.when(F.col("z0").isNotNull() & F.col("z1").isNotNull() & F.col("z2").isNotNull(), F.element_at(numbers, _nearest(last)))
    return placed.select(*own.columns, group.cast("int").alias("grupo"))
