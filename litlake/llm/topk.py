"""Exact search for the vectors with the largest inner products.

Vectors are dealt into blocks, and a task multiplies a block of queries with
a block of candidates at a time. From each such tile only the best few per
query go on, and a tree of merges, each over a bounded number of lists, joins
them into the final list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of a block of candidates; a task multiplies
#: SLICE_ROWS of its queries at a time.
QUERY_ROWS, SHARD_ROWS, SLICE_ROWS = 16_384, 4096, 512
#: Score of a query with itself, below every real one.
OWN = np.iinfo(np.int64).min
#: Lists that one merge joins.
FAN_IN = 32


def finite(vector: str) -> Column:
    """Whether a vector is there, has components and all are finite numbers."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & real, F.lit(False))


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; by floating point where that is exact."""
    if not len(queries) or not len(candidates):
        return np.zeros((len(queries), len(candidates)), dtype=np.int64)
    largest = float(np.abs(queries.astype(float)).max()) * float(np.abs(candidates.astype(float)).max())
    if largest * queries.shape[1] < 2**53:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    return queries @ candidates.T


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` highest scores, ties to smaller ids.

    Only columns that reach the row's k-th score are sorted."""
    cut = np.partition(scores, -k, axis=1)[:, -k]
    best = np.empty((len(scores), k), dtype=np.int64)
    for row, (own, least) in enumerate(zip(scores, cut)):
        enough = np.flatnonzero(own >= least)
        best[row] = enough[np.lexsort((-ids[enough], own[enough]))[: -k - 1 : -1]]
    return best


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each query row its ``k`` best matches among all other rows:
    ``query_id``, ``rank`` from 1, the match's id and the ``score``.

    Components become ``floor(scale * x)`` and the score is the integer inner
    product, computed exactly; ties go to the smaller id. Vectors without an
    id, without components or with null or non-finite ones take no part, and
    vectors of different length are never compared. Rows with the query's own
    id are not candidates. Repeated rows are one candidate and one query; an
    id with several vectors is searched with each and has one list."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = vectors.where(finite(vector) & F.col(id).isNotNull())
    usable = usable.select(F.col(id).cast("long").alias("id"), whole.alias("v"), is_query.alias("asks"))
    usable = usable.dropDuplicates(["id", "v"]).withColumn("dim", F.size("v"))
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asking // QUERY_ROWS) or 1
    block = F.xxhash64("id", "v")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own_shard = F.pmod(block, F.lit(shards)).cast("int").alias("shard")
    own_block = F.pmod(block, F.lit(blocks)).cast("int").alias("block")
    # New names on one side keep the two uses of the table apart.
    candidates = usable.select(
        F.col("dim").alias("length"), F.col("id").alias("other"), F.col("v").alias("w"), own_shard, every(blocks).alias("block")
    )
    queries = usable.where("asks").select("dim", "id", "v", own_block, every(shards).alias("shard"))

    def search(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": [], "shard": []}, dtype="int64")]
        if len(queries) and len(candidates):
            ids, values = candidates["other"].to_numpy(), np.stack(candidates["w"])
            for first in range(0, len(queries), SLICE_ROWS):
                part = queries.iloc[first : first + SLICE_ROWS]
                own = part["id"].to_numpy()
                scores = products(np.stack(part["v"]), values)
                scores[own[:, None] == ids] = OWN
                best = best_of(scores, ids, min(k, len(ids)))
                found.append(pd.DataFrame({
                    "query_id": np.repeat(own, best.shape[1]), "id": ids[best].ravel(),
                    "score": np.take_along_axis(scores, best, axis=1).ravel(), "shard": key[2],
                }))
        joined = pd.concat(found)
        return joined[joined["score"] != OWN]

    tiles = queries.groupBy("dim", "block", "shard").cogroup(candidates.groupBy("length", "block", "shard"))
    lists = tiles.applyInPandas(search, "query_id long, id long, score long, shard long")
    by_score = [F.desc("score"), F.asc("id")]
    while shards > FAN_IN:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        merged = Window.partitionBy("query_id", "shard").orderBy(*by_score)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))
    ranked = lists.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
