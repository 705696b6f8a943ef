"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart. All vectors are put
in one sequence, sorted by their grid cells of that width on the leading
principal dimensions. The sequence is joined with itself recursively: pairs
of intervals whose bounding boxes lie farther apart than a cell are skipped,
the others are split, down to blocks that one task compares, and there down to
parts of blocks. A block travels to each block near it, so blocks are as large as
a task's memory allows. Equal vectors are one node, and of all links found only
those that join two groups still apart are passed on, beside each vector's number
of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from litlake.llm.components import connected_components, spanning_links
from litlake.llm.topk import finite

#: Principal dimensions of the grid.
GRID_DIMS = 4
#: Passes over all vectors that find these dimensions.
AXIS_PASSES = 3
#: Size of a block's vectors in double precision, and the least number of blocks,
#: so that a small table keeps several tasks busy.
BLOCK_BYTES, LEAST_BLOCKS = 32 * 1024 * 1024, 8
#: Vectors of the parts in which two blocks are compared.
PART_ROWS = 512
#: Intervals that one is split into.
FAN_OUT = 16


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares can't overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """About the leading axes of all vectors, by their length, from a few rounds
    of subspace iteration. Each task adds up its products with the axes so far,
    so what is gathered grows with the vectors' length, not its square. Any axes
    give right links; better ones skip more blocks."""
    random = np.random.default_rng(0)
    dims = [row.dim for row in nodes.select("dim").distinct().collect()]
    axes = {dim: np.linalg.qr(random.normal(size=(dim, min(dim, GRID_DIMS))))[0] for dim in dims}
    for _ in range(AXIS_PASSES if dims else 0):

        def products(batches: Iterator[pd.DataFrame], axes: dict[int, np.ndarray] = axes) -> Iterator[pd.DataFrame]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for dim, own in batch.groupby("dim")["v"]:
                    x = unit(np.stack(own))
                    sums[dim] = sums.get(dim, 0) + x.T @ (x @ axes[dim])
            for dim, total in sums.items():
                yield pd.DataFrame({"dim": dim, "cell": np.arange(total.size), "value": total.ravel()})

        cells = nodes.select("dim", "v").mapInPandas(products, "dim int, cell int, value double")
        cells = cells.groupBy("dim", "cell").agg(F.sum("value").alias("value")).toPandas().sort_values(["dim", "cell"])
        axes = {int(dim): np.linalg.qr(own["value"].to_numpy().reshape(dim, -1))[0] for dim, own in cells.groupby("dim")}
    return axes


def number_type(nodes: DataFrame) -> type:
    """Single precision where the vectors are given so, which loses nothing."""
    return np.float32 if nodes.schema["v"].dataType.elementType == FloatType() else np.float64


def blocks_in_order(nodes: DataFrame, axes: dict[int, np.ndarray], width: float) -> DataFrame:
    """The grid-ordered sequence in blocks: ``part`` and ``n`` tell a block's
    place, ``dim`` the vectors' length, ``low`` and ``high`` its bounding box,
    and ``nodes``, ``copies`` and ``vectors`` its contents as bytes."""
    kind = number_type(nodes)

    @F.pandas_udf("array<double>")
    def projected(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype="object")
        for dim, own in vectors.groupby(vectors.map(len)):
            points = np.zeros((len(own), GRID_DIMS))
            points[:, : axes[dim].shape[1]] = unit(np.stack(own)) @ axes[dim]
            out.loc[own.index] = pd.Series([*points], index=own.index)
        return out

    placed = nodes.withColumn("point", projected("v")).checkpoint()  # sampled for the ranges, then sorted
    order = ["dim", *(F.floor(F.col("point")[i] / width) for i in range(GRID_DIMS)), F.col("point")[0], "node"]
    size = placed.agg(F.sum(F.col("dim").cast("long") * 8)).first()[0] or 0
    # The ranges follow a sample, so they are made a little smaller than a block.
    partitions = max(LEAST_BLOCKS, math.ceil(1.25 * size / BLOCK_BYTES))
    dealt = placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n, held = TaskContext.get().partitionId(), 0, None
        for batch in [*batches, None]:
            if batch is not None:
                held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while held is not None and len(held):
                most = max(1, BLOCK_BYTES // (8 * int(held["dim"].iloc[0])))
                if batch is not None and len(held) <= most:
                    break
                own = held[:most]
                own = own[own["dim"] == own["dim"].iloc[0]]
                held = held[len(own) :]
                points = np.stack(own["point"])
                yield pd.DataFrame({
                    "part": [part], "n": [n], "dim": [own["dim"].iloc[0]],
                    "low": [points.min(axis=0)], "high": [points.max(axis=0)],
                    "nodes": [own["node"].to_numpy().tobytes()], "copies": [own["copies"].to_numpy().tobytes()],
                    "vectors": [np.stack(own["v"]).astype(kind).tobytes()],
                })
                n += 1

    schema = "part int, n int, dim int, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"
    blocks = dealt.select("dim", "point", "node", "copies", "v").mapInPandas(cut, schema).checkpoint()
    counts = blocks.groupBy("part").agg(F.count("*").alias("count"))
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return blocks.join(offsets, "part").withColumn("block", F.col("offset") + F.col("n")).drop("part", "n", "offset")


def near_blocks(boxes: DataFrame, count: int, width: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks that may hold vectors within ``width``,
    found by splitting near pairs of intervals again and again."""
    size = 1
    while size < count:
        size *= FAN_OUT
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    while size > 1:
        size //= FAN_OUT
        number = F.floor(F.col("block") / size)
        corner = lambda side, pick: F.array(*[pick(F.col(side)[i]) for i in range(GRID_DIMS)]).alias(side)
        level = boxes.groupBy(number.alias("i")).agg(
            corner("low", F.min), corner("high", F.max), F.min("dim").alias("from_dim"), F.max("dim").alias("to_dim")
        )
        level = level.withColumn("parent", F.floor(F.col("i") / FAN_OUT))
        names = ["i", "low", "high", "from_dim", "to_dim", "parent"]
        left = level.select(*[F.col(c).alias(f"a_{c}") for c in names])
        right = level.select(*[F.col(c).alias(f"b_{c}") for c in names])
        gaps = [F.greatest(F.col("a_low")[i] - F.col("b_high")[i], F.col("b_low")[i] - F.col("a_high")[i], F.lit(0.0)) for i in range(GRID_DIMS)]
        near = sum(g * g for g in gaps) <= width * width + 1e-9
        same_length = (F.col("a_from_dim") <= F.col("b_to_dim")) & (F.col("b_from_dim") <= F.col("a_to_dim"))
        split = pairs.join(left, F.col("a") == F.col("a_parent")).join(right, F.col("b") == F.col("b_parent"))
        pairs = split.where(near & same_length & (F.col("a_i") <= F.col("b_i"))).select(F.col("a_i").alias("a"), F.col("b_i").alias("b"))
    return pairs


def distant_parts(x: np.ndarray, y: np.ndarray, axes: np.ndarray, width: float) -> np.ndarray:
    """Which parts of two blocks lie farther apart than ``width``."""

    def boxes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points, starts = vectors @ axes, np.arange(0, len(vectors), PART_ROWS)
        return np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)

    (a_low, a_high), (b_low, b_high) = boxes(x), boxes(y)
    gaps = np.maximum(0, np.maximum(a_low[:, None] - b_high[None], b_low[None] - a_high[:, None]))
    return (gaps * gaps).sum(axis=2) > width * width + 1e-9


def compare(a: tuple, b: tuple, same: bool, cosine: float, axes: np.ndarray) -> pd.DataFrame:
    """Links between two blocks given as nodes, copies and unit vectors: rows
    with ``links`` above 0 count the links of node ``a``, the others are links."""
    (a_nodes, a_copies, x), (b_nodes, b_copies, y) = a, b
    links = [np.zeros(len(a_nodes)), np.zeros(len(b_nodes))]
    label = np.arange(len(a_nodes) + len(b_nodes))
    if same:
        label[len(a_nodes) :] = label[: len(a_nodes)]
    found, distant = [], distant_parts(x, y, axes, (2 - 2 * cosine) ** 0.5)
    for i in range(0, len(x), PART_ROWS):
        for j in range(i if same else 0, len(y), PART_ROWS):
            if distant[i // PART_ROWS, j // PART_ROWS]:
                continue
            rows, columns = np.nonzero(x[i : i + PART_ROWS] @ y[j : j + PART_ROWS].T >= cosine)
            rows, columns = rows + i, columns + j
            if same:
                once = rows < columns
                rows, columns = rows[once], columns[once]
            if len(rows):
                links[0] += np.bincount(rows, b_copies[columns], len(x))
                links[1] += np.bincount(columns, a_copies[rows], len(y))
                found.append(np.stack(spanning_links(label, rows, columns + (0 if same else len(x)))))
    every = np.concatenate([a_nodes, b_nodes])
    pairs = every[np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1)]
    counts = np.concatenate(links)
    linked = np.flatnonzero(counts)
    return pd.DataFrame({
        "a": np.concatenate([pairs[0], every[linked]]),
        "b": pd.array(np.concatenate([pairs[1], np.zeros(len(linked), dtype=np.int64)]), dtype="Int64"),
        "links": np.concatenate([np.zeros(len(pairs[0])), counts[linked]]).astype(np.int64),
    })


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors at ``cosine`` or
    more), ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether that is its own).

    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing; neither do vectors of different length.
    Repeated rows are vectors of their own. A null id is never the smallest
    unless a whole group has none."""
    width = (2 - 2 * cosine) ** 0.5
    usable = finite(vector) & F.exists(vector, lambda x: x != 0)
    key = F.when(usable, F.struct(F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2")))
    rows = vectors.select(id, vector, key.alias("key"))
    distinct = rows.where("key is not null").groupBy("key")
    distinct = distinct.agg(F.count("*").alias("copies"), F.min(id).alias("first"), F.any_value(vector).alias("v"))
    # The checkpoint fixes the partitions, and with them the numbers given next.
    nodes = distinct.withColumn("dim", F.size("v")).checkpoint().withColumn("node", F.monotonically_increasing_id())
    points = nodes.select("node", "copies", "dim", "v")
    axes, kind = principal_axes(points), number_type(points)
    blocks = blocks_in_order(points, axes, width)
    pairs = near_blocks(blocks.select("block", "dim", "low", "high"), blocks.count(), width)
    # Each block goes once to every pair that it is in.
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    tasks = sides.join(blocks.select("block", "dim", "nodes", "copies", "vectors"), "block")

    def linked(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        def block(number: int) -> tuple:
            row = batch[batch["block"] == number].iloc[0]
            nodes, copies = (np.frombuffer(row[c], dtype=np.int64) for c in ("nodes", "copies"))
            return nodes, copies, unit(np.frombuffer(row["vectors"], dtype=kind).reshape(len(nodes), -1))

        if batch["dim"].nunique() > 1:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype=np.int64)
        a = block(key[0])
        return compare(a, a if key[0] == key[1] else block(key[1]), key[0] == key[1], cosine, axes[int(batch["dim"].iloc[0])])

    found = tasks.groupBy("a", "b").applyInPandas(linked, "a long, b long, links long").checkpoint()
    links = found.where("links = 0").select("a", "b")
    counts = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(links)
    known = nodes.select("key", "node", "copies", "first").join(counts, "node", "left").join(roots, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    others = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    known = known.join(smallest, "root").select("key", others, "component_id")
    joined = rows.select(id, "key").join(known, "key", "left")
    component = F.when(F.col("key").isNull(), F.col(id)).otherwise(F.col("component_id"))
    return joined.select(
        id, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col(id).eqNullSafe(component).alias("kept")
    )
