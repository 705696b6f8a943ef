"""How filters of a corpus interact: which documents each one removes, and how
that depends on the order in which they run.

Every filter is judged on every document once. A document fails the filter
against copies if a document with a smaller id has the same text, which a
left semi join finds. All failures of a document are one number with a bit for
each filter, and there are few such numbers, so all orders of the filters are
worked out from how often each number occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Rows with the same text that one task compares; more are dealt out.
COPIES = 100_000


#: Which texts fail, given as code points, as UTF-8 and as words.
FILTERS: dict[str, Callable[[str, bytes, list[bytes]], bool]] = {
    # Under 100 words.
    "A": lambda text, raw, words: len(words) < 100,
    # Less than 80 % of the words are distinct.
    "B": lambda text, raw, words: 100 * len(set(words)) < 80 * len(words),
    # More than 10 % capital letters A-Z.
    "C": lambda text, raw, words: 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 10 * len(text),
    # Any of these signs.
    "D": lambda text, raw, words: len(raw) > len(raw.translate(None, b"#$%&*|")),
}


def failed_filters(text: Column, filters: Mapping[str, Callable] = FILTERS) -> Column:
    """A number with a bit for each filter that the whole text fails, in the
    order of ``filters``. Words are parted by ASCII white space, a null text is
    an empty one."""
    checks = [(1 << n, fails) for n, fails in enumerate(filters.values())]

    @F.pandas_udf("int")
    def judged(batch: pd.Series) -> pd.Series:
        found = []
        for own in batch.fillna(""):
            raw = own.encode()
            words = raw.split()
            found.append(sum(bit for bit, fails in checks if fails(own, raw, words)))
        return pd.Series(found, dtype="int32")

    return judged(text)


def later_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids (``id``) and text hashes (``hash``) of all rows whose text some
    row with a smaller id has too. A null text equals an empty one; a row
    without an id is no copy and makes none.

    Texts that occur once are no one's copies, so only the others, once each,
    stand on the right side of the join. Rows of a very common text are dealt
    out, and the text's smallest id is sent to each part."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(id).alias("id"), whole.alias("text"), F.xxhash64(whole).alias("hash")).where("id is not null")
    several = rows.groupBy("hash", "text").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    several = several.where("copies > 1").checkpoint()
    # There is at most one such hash in COPIES rows.
    common = several.where(F.col("copies") > COPIES).groupBy("hash").agg(F.ceil(F.max("copies") / COPIES).alias("parts"))

    def with_parts(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(common), "hash", "left").fillna(1, ["parts"])

    left = with_parts(rows).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("l")
    right = with_parts(several).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("r")
    same = (F.col("l.hash") == F.col("r.hash")) & (F.col("l.part") == F.col("r.part")) & (F.col("l.text") == F.col("r.text"))
    return left.join(right, same & (F.col("r.first") < F.col("l.id")), "left_semi").select("id", "hash")


def failure_sets(
    documents: DataFrame, filters: Mapping[str, Callable] = FILTERS, part: str = "lang", id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per different id and text: ``id``, ``part`` (null as empty),
    ``rows`` (how often it occurs) and ``failed``, with a bit for each of
    ``filters`` that it fails, in their order, and the last if it is a later copy."""
    judged = documents.select(
        F.col(id).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"),
        F.coalesce(part, F.lit("")).alias("part"), F.lit(1).cast("long").alias("rows"), failed_filters(F.col(text), filters).alias("failed"),
    )
    copied = later_copies(documents, id, text).withColumn("failed", F.lit(1 << len(filters)))
    every = judged.unionByName(copied, allowMissingColumns=True)
    found = every.groupBy("id", "hash").agg(F.collect_set("part").alias("parts"), F.sum("rows").alias("rows"), F.bit_or("failed").alias("failed"))
    return found.select("id", F.array_min("parts").alias("part"), "rows", "failed")


def filter_orders(failures: DataFrame, names: str) -> DataFrame:
    """What each filter does at each place of every order, per ``part``.

    ``failures`` has ``part``, ``failed`` (a bit per filter, in the order of
    ``names``), ``rows``, ``good`` and ``toxic`` rows. Returns ``filter_order``,
    ``step`` (from 1) and the rows ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing it, but removed before), ``unique_fails`` (failing no
    other filter), ``good_lost`` and ``toxic_lost`` (removed by it), and
    ``shapley``, what the filter removes in all orders together."""
    bit = {name: 1 << n for n, name in enumerate(names)}
    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(f"struct('{''.join(order)}' as filter_order, {step} as step, {before} as before, {bit[name]} as own)")
            before |= bit[name]
    sets = failures.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")])
    placed = sets.withColumn("s", F.explode(F.expr(f"array({','.join(steps)})"))).select("*", "s.*")
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda condition, column="rows": F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("long")
    # Of the filters that a document fails, each comes first in equally many orders.
    orders = len(steps) // len(names)
    first = F.sum(F.when(fails, F.col("rows") * F.lit(orders) / F.bit_count("failed")).otherwise(0))
    return placed.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
        F.round(first).cast("long").alias("shapley"),
    )


def audit(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``filter_orders`` of FILTERS and, as ``E``, the filter against copies, per
    ``part`` of the documents.

    ``labels`` tells by ``id`` which documents have ``quality`` 1 or ``toxic``
    1; a document with several labels counts if any says so. Rows that share an
    id are judged each by its own text and count each; those that share the text
    too count in the part that comes first."""
    flag = lambda name: F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(name)
    known = labels.where(F.col(id).isNotNull()).groupBy(F.col(id).alias("id")).agg(flag("quality"), flag("toxic"))
    failures = failure_sets(documents, part=part, id=id, text=text).join(known, "id", "left")
    counted = lambda name: F.coalesce(F.col("rows") * F.col(name), F.lit(0))
    failures = failures.withColumns({"good": counted("quality"), "toxic": counted("toxic")})
    return filter_orders(failures, "".join(FILTERS) + "E")
