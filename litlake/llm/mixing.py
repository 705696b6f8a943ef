"""Mixing sources of text to target weights.

The words of each source form one long stream, cut into blocks of equal
length. Every source gets as many slots in the mix as its target needs. The
slots of all sources are dealt over the output shards by one pseudorandom
permutation, so each shard's counts per source are a multinomial draw without
replacement and their totals meet the targets. Another permutation per source
maps a slot to the block it takes, and blocks are joined by that index; a
source in demand is gone through again only after all its blocks were taken.

Everything is a DataFrame expression. Only ids, sizes and block numbers are
shuffled; texts move once, when mixed documents are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litlake.llm.names import unused

#: Words are parted by ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?![\x20\x09-\x0D])"
#: A source is gone through at most this often.
MOST_PASSES = 3
#: Words whose positions one window counts; larger sources take more windows.
CHUNK = 4_000_000
#: Slots that one row expands to, and such rows that one task takes at most.
SEGMENT, SEGMENTS = 16_384, 64


def permuted(position: Column, count: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. count-1 for each seed.

    In each round a position may swap with its mirror image about a random
    point; both ask the same hash, so the swap is mutual for any count."""

    def swap(at: Column, number: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(number, *seed), count) - at, count)
        return F.when(F.xxhash64(F.greatest(at, mirror), number, *seed) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(12)), position.cast("long"), swap)


def source_targets(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` of each source.

    Sources in code-point order, null last, take the weights in turn and share
    all words by them. A target stops at MOST_PASSES times its source; what is
    left over is shared by the others."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    most = F.lit(float(MOST_PASSES)) * F.col("source_size")
    shares = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("full_at", most / weight)
    by_level = Window.orderBy("full_at", "number")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    shares = shares.withColumn("level", left / F.sum("weight").over(after))
    # The first source that its share does not fill sets the level for all after it.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.struct(-F.col("full_at"), -F.col("number"), "level"))).over(everything)
    target = F.least(most, F.coalesce(level["level"], F.col("level")) * F.col("weight"))
    return shares.select("source", "number", "source_size", target.alias("target"))


def source_slots(targets: DataFrame, block: int) -> DataFrame:
    """Add the source's ``blocks`` and ``slots``, its ``first`` slot and
    ``all_slots`` of the mix. Slots make up for a last block that is not full."""
    blocks = F.ceil(F.col("source_size") / block)
    slots = F.coalesce(F.round(F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size"))), F.lit(0)).cast("long")
    by_number = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sources = targets.withColumn("blocks", blocks).withColumn("slots", slots)
    first = F.coalesce(F.sum("slots").over(by_number), F.lit(0))
    return sources.withColumn("first", first).withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))


def mix_slots(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot: its ``shard`` and ``place`` there, and the ``number``
    of the source and ``block`` that fill it."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SEGMENT).cast("long")))
    parts = sources.where("slots > 0").withColumn("from", starts)
    # These rows are tiny before they expand, so the number of tasks is set by the slots.
    count = sources.agg(F.sum(F.ceil(F.col("slots") / SEGMENT))).first()[0] or 0
    tasks = max(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(count) // SEGMENTS))
    parts = parts.repartition(tasks, "number", "from")
    last = F.least(F.col("slots"), F.col("from") + SEGMENT) - 1
    slots = parts.withColumn("slot", F.explode(F.sequence("from", last)))
    place = permuted(F.col("first") + F.col("slot"), F.col("all_slots"), F.lit(seed))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    taken = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number"), turn)
    slots = slots.select("number", taken.alias("block"), place.alias("place"))
    return slots.select("number", "block", F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("place"))


def with_source(sized: DataFrame, sources: DataFrame) -> DataFrame:
    return sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])


def document_blocks(sized: DataFrame, sources: DataFrame, block: int) -> DataFrame:
    """One row per document and block it reaches into: the columns of
    ``sized``, ``number``, ``row`` (a key of the document's row), ``block``
    and the words ``from`` up to ``until`` of the document that lie in it.
    Documents without words reach into none."""
    located = with_source(sized.where("size > 0"), sources)
    chunks = F.ceil(F.col("source_size") / CHUNK) + 1
    located = located.withColumn("chunk", F.pmod(F.xxhash64("own", F.lit("chunk")), chunks))
    totals = located.groupBy("number", "chunk").agg(F.sum("size").alias("words"))
    by_chunk = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("number", "chunk", F.coalesce(F.sum("words").over(by_chunk), F.lit(0)).alias("offset"))
    in_chunk = Window.partitionBy("number", "chunk").orderBy("own", "other")
    row = F.struct("number", "chunk", F.row_number().over(in_chunk).alias("n"))
    before = F.sum("size").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = located.withColumn("row", row).withColumn("before", before).join(offsets, ["number", "chunk"])
    start = F.col("offset") + F.col("before")
    reached = F.sequence(F.floor(start / block), F.floor((start + F.col("size") - 1) / block))
    spread = placed.withColumn("block", F.explode(reached))
    return spread.select(
        *sized.columns, "source_size", "target", "number", "row", "block",
        F.greatest(F.lit(0), F.col("block") * block - start).alias("from"),
        F.least("size", (F.col("block") + 1) * block - start).alias("until"),
    )


def _sized(documents: DataFrame, weights: Sequence[float], block: int, id: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """The documents' ids, sizes and keys, and their sources."""
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    keys = F.xxhash64(id, text).alias("own"), F.xxhash64(text, id).alias("other")
    sized = documents.select(F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"), *keys)
    sized = sized.checkpoint()  # one pass over the texts
    return sized, source_slots(source_targets(sized, weights), block).checkpoint()


def _taken_blocks(sized: DataFrame, sources: DataFrame, block: int, seed: int) -> DataFrame:
    """``document_blocks`` with ``times``, how often the mix takes each."""
    times = mix_slots(sources, 4096, seed).groupBy("number", "block").agg(F.count("*").alias("times"))
    # The planner takes the few rows that slots are made of for their size, and
    # would broadcast a table that grows with the corpus.
    times = times.hint("merge")
    return document_blocks(sized, sources, block).join(times, ["number", "block"], "left").fillna(0, ["times"])


def mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), block: int = 256, seed: int = 17,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    One row per document: its id, ``size`` in words, ``source_size``,
    ``target`` (its source's words in the mix) and ``taken`` (repeats counted,
    at most MOST_PASSES times the size). A null text has no words, a null
    source is a source of its own, repeated rows count each. Reruns agree."""
    sized, sources = _sized(documents, weights, block, id, text, source)
    words = ((F.col("until") - F.col("from")) * F.col("times")).cast("long")
    found = _taken_blocks(sized, sources, block, seed)
    found = found.groupBy("row", "id", "size", "source_size", "target").agg(F.sum(words).alias("taken")).drop("row")
    empty = with_source(sized.where("size = 0"), sources).select("id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    return found.unionByName(empty).withColumnRenamed("id", id)


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), block: int = 256, seed: int = 17,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The mix itself, with the columns of ``documents``: a row for each
    unbroken stretch of a document that the mix takes, as often as it is
    taken. Most documents are taken whole and keep their text as it is; of
    others only the taken words stay, with the white space between them.
    Documents without words are left out."""
    found = _taken_blocks(*_sized(documents, weights, block, id, text, source), block, seed).where("times > 0")
    copies = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
    order = Window.partitionBy("row", "copy").orderBy("block")
    stretches = copies.withColumn("stretch", F.col("block") - F.row_number().over(order))
    stretches = stretches.groupBy("row", "copy", "stretch", "own", "other", "size")
    own, other, size, first, end, n = unused(documents.columns, "_own", "_other", "_size", "_from", "_until", "_n")
    stretches = stretches.agg(F.min("from").alias(first), F.max("until").alias(end))
    stretches = stretches.select(F.col("own").alias(own), F.col("other").alias(other), F.col("size").alias(size), first, end)
    keyed = documents.withColumn(own, F.xxhash64(id, text)).withColumn(other, F.xxhash64(text, id))
    # Rows that are repeated have stretches of their own; their text is needed once.
    alike = Window.partitionBy(own, other).orderBy(own)
    once = keyed.withColumn(n, F.row_number().over(alike)).where(F.col(n) == 1).drop(n)
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), WORD_START)
    part = F.array_join(F.slice(words, (F.col(first) + 1).cast("int"), (F.col(end) - F.col(first)).cast("int")), "")
    whole = (F.col(first) == 0) & (F.col(end) == F.col(size))
    joined = once.join(stretches, [own, other])
    return joined.withColumn(text, F.when(whole, F.col(text)).otherwise(part)).select(documents.columns)
