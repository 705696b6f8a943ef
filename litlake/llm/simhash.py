"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most ``max_bits`` bits apart agree on at least two of
``max_bits + 2`` blocks of bits, so candidates are found by joining on every
pair of blocks and then verified by their Hamming distance. Equal
fingerprints are one node, so exact copies cost nothing. Buckets too large
for one task are dealt out as tiles, and of all close pairs only those that
join two groups still apart are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.llm.components import connected_components, spanning_links
from litlake.llm.names import unused

#: Fingerprints of one bucket that a task compares with each other at a time.
TILE = 2048


def fingerprint(text: str, words: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = [*accumulate(len(p) + 1 for p in parts)]
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = 4, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the SimHash of every whole text: A-Z lower-cased, words parted by
    ASCII white space, repeated shingles counted. A text of fewer words is one
    shingle; a null, empty or blank text has fingerprint 0."""

    @F.pandas_udf("long")
    def computed(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in batch.fillna("")], dtype="int64")

    return documents.withColumn(output, computed(F.col(text)))


def block_masks(max_bits: int) -> list[int]:
    """Masks of every pair of blocks, as signed 64-bit integers."""
    count = max_bits + 2
    edges = [round(64 * i / count) for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def joining_pairs(values: np.ndarray, bucket: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs within the buckets of sorted rows that connect all close
    rows of a bucket. All buckets advance together: step d compares each row
    with the d-th after it."""
    count, values = len(values), values.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    last = np.repeat(np.r_[starts[1:], count], np.diff(np.r_[starts, count])) - 1
    label = np.arange(count)
    rows, step, left, right = np.arange(count), 0, [], []
    while True:
        step += 1
        rows = rows[rows + step <= last[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= max_bits]
        a, b = spanning_links(label, near, near + step)
        left.append(a)
        right.append(b)
    empty = np.zeros(0, dtype=np.int64)
    values = values.view(np.int64)
    return values[np.concatenate([empty, *left])], values[np.concatenate([empty, *right])]


def close_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct fingerprints ``f`` within ``max_bits``."""
    masks = block_masks(max_bits)
    keyed = nodes.select("f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m)) for m in masks])).alias("pair", "key"))
    sizes = keyed.groupBy("pair", "key").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / TILE).cast("int")
    shared = keyed.join(sizes, ["pair", "key"]).select("*", chunks.alias("chunks"))
    shared = shared.withColumn("chunk", F.pmod(F.xxhash64("f"), F.col("chunks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("chunk"))
    tiles = F.transform(others, lambda c: F.least(c, F.col("chunk")).cast("long") * F.col("chunks") + F.greatest(c, F.col("chunk")))
    tiles = F.when(F.col("chunks") == 1, F.array(F.lit(0).cast("long"))).otherwise(tiles)
    tiled = shared.select("f", F.explode(tiles).alias("tile"), "pair", "key")
    tiled = tiled.select("f", F.xxhash64("pair", "key", "tile").alias("bucket"))
    dealt = tiled.repartition("bucket").sortWithinPartitions("bucket", "f")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, buckets = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            values = np.concatenate([values, batch["f"].to_numpy()])
            buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
            whole = np.searchsorted(buckets, buckets[-1])  # the last bucket may go on in the next batch
            a, b = joining_pairs(values[:whole], buckets[:whole], max_bits)
            yield pd.DataFrame({"a": a, "b": b})
            values, buckets = values[whole:], buckets[whole:]
        a, b = joining_pairs(values, buckets, max_bits)
        yield pd.DataFrame({"a": a, "b": b})

    return dealt.mapInPandas(compare, "a long, b long")


def _grouped(documents: DataFrame, words: int, max_bits: int, id: str, text: str) -> DataFrame:
    """``id``, ``f`` and ``first``: the smallest (no id, id, text hash) of the
    document's group."""
    # One pass over the texts; everything after it works on ids and fingerprints.
    marked = fingerprints(documents.select(id, text), words, text, "f")
    marked = marked.select(id, "f", F.struct(F.isnull(id), F.col(id), F.xxhash64(text)).alias("own")).checkpoint()
    nodes = marked.groupBy("f").agg(F.min("own").alias("own"))
    groups = connected_components(close_links(nodes.select("f"), max_bits)).withColumnRenamed("node", "f")
    rooted = nodes.join(groups, "f", "left").select("f", "own", F.coalesce("root", "f").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("own").alias("first"))
    members = rooted.join(smallest, "root").select("f", "first")
    return marked.join(members, "f").select(id, "f", "first")


def near_duplicate_groups(
    documents: DataFrame, words: int = 4, max_bits: int = 4, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (a long) and
    ``component_id``, the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits.

    Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows are returned as often as they occur. A null id is never the
    smallest unless a whole group has none."""
    groups = _grouped(documents, words, max_bits, id, text)
    return groups.select(id, F.col("f").alias("fingerprint"), F.col(f"first.{id}").alias("component_id"))


def keep_one_per_group(
    documents: DataFrame, words: int = 4, max_bits: int = 4, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents without near copies: of each group one row stays, that
    with the smallest id (of several texts under one id, the one with the
    smallest hash), with all its columns."""
    groups = _grouped(documents, words, max_bits, id, text)
    missing, own, digest = unused(documents.columns, "_missing", "_id", "_hash")
    kept = groups.select(F.col("first.*")).distinct().toDF(missing, own, digest)
    same = F.col(id).eqNullSafe(F.col(own)) & (F.xxhash64(text) == F.col(digest))
    return documents.join(kept, same, "left_semi").dropDuplicates([id, text])
