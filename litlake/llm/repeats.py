"""Removing long strings that occur more than once in a corpus.

Texts are parsed into phrases at the triggers of a rolling hash: every string
of ``length`` bytes contains the trigger with its smallest hash, and equal
strings contain it at the same place. So all strings that share a trigger
stand in one phrase, texts become lists of phrases, and the dictionary of
distinct phrases is far smaller than a repetitive corpus. A phrase found
twice is repeated as a whole. Only where different phrases share a trigger
are their strings compared one by one, each distinct phrase once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that make up a trigger.
TRIGGER = 64
#: Low bits of a trigger's hash that give way to its position.
PLACE = np.uint64((1 << 24) - 1)
#: Strings of a phrase that are compared in the same task, by their distance to the trigger.
BAND = 32
#: Phrases of one trigger whose bands are compared whole. The strings of more
#: common triggers are dealt out one by one, which bounds a task's memory.
MANY = 50_000
#: Strings that are equal agree in these columns.
GROUP = ["trigger", "band", "part"]
BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


@cache
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of ``base`` modulo 2**64."""
    found = np.ones(1, dtype=np.uint64)
    for done in range(bits):
        found = np.concatenate([found, found * np.uint64(pow(base, 1 << done, 1 << 64))])
    return found


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes."""
    bits = len(data).bit_length()
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[data] * powers(BASE, bits)[: len(data)])])
    back = powers(pow(BASE, -1, 1 << 64), bits)
    return mixed((sums[length:] - sums[:-length]) * back[: len(data) - length + 1])


def triggers(data: np.ndarray, length: int) -> np.ndarray:
    """The place of the trigger in each string of ``length`` bytes."""
    hashes = rolling(data, TRIGGER)
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, covered = length - TRIGGER + 1, 1
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < width:
        least = np.minimum(least[: covered - width], least[width - covered :])
    return (least & PLACE).astype(np.int64)


def phrases(text: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """First string, last string, hash of the trigger and hash of the whole
    phrase, for each phrase of a text. Very long texts are parsed in parts."""
    found, digest = [], xxhash.xxh3_64_intdigest
    most = 1 << 23
    for start in range(0, len(text) - length + 1, most):
        part = text[start : start + most + length - 1]
        place = triggers(np.frombuffer(part, dtype=np.uint8), length)
        firsts = np.flatnonzero(np.diff(place, prepend=-1))
        lasts = np.append(firsts[1:], len(place)) - 1
        for first, last, at in zip(firsts.tolist(), lasts.tolist(), place[firsts].tolist()):
            found.append((start + first, start + last, digest(part[at : at + TRIGGER]), digest(part[first : last + length], at - first)))
    return found


def parse(texts: DataFrame, length: int) -> DataFrame:
    """``t1``, ``t2`` (the text), ``first``, ``last`` string, ``trigger`` and ``phrase``."""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [phrases(t.encode(), length) for t in batch["text"]]
            counts = [len(p) for p in own]
            rows = np.array([p for phrase in own for p in phrase], dtype=np.uint64).reshape(-1, 4).view(np.int64)
            out = pd.DataFrame(rows, columns=["first", "last", "trigger", "phrase"])
            yield out.assign(t1=np.repeat(batch["t1"].to_numpy(), counts), t2=np.repeat(batch["t2"].to_numpy(), counts))

    schema = "t1 long, t2 long, first int, last int, trigger long, phrase long"
    return texts.where(F.octet_length("text") >= length).select("t1", "t2", "text").mapInPandas(parsed, schema)


def string_bands(texts: DataFrame, contested: DataFrame, length: int) -> DataFrame:
    """Hashes of the single strings of contested phrases, in bands of equal
    distance to the trigger. Where ``many`` phrases share the trigger, each
    string has a row of its own, and ``part`` is its hash instead of 0."""
    columns = [*GROUP, "phrase", "once", "t1", "t2", "first", "keys"]

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if (row.t1, row.t2) == before:  # a copy of the same text
                    continue
                before = row.t1, row.t2
                text = row.text.encode()
                for p in row.phrases:
                    data = text[p["first"] : p["last"] + length]
                    strings = rolling(np.frombuffer(data, dtype=np.uint8), length)
                    at = int(triggers(np.frombuffer(data[:length], dtype=np.uint8), length)[0])
                    distance = at - np.arange(len(strings))
                    keys = mixed(strings + np.uint64(BASE) * distance.astype(np.uint64)) ^ np.uint64(p["trigger"] & (2**64 - 1))
                    if p["many"]:
                        cuts, parts = range(len(strings) + 1), keys.view(np.int64).tolist()
                    else:
                        cuts = [0, *(np.flatnonzero(np.diff(distance // BAND)) + 1).tolist(), len(strings)]
                        parts = [0] * len(cuts)
                    for part, a, b in zip(parts, cuts, cuts[1:]):
                        place = p["trigger"], int(distance[a]) // BAND, part
                        rows.append((*place, p["phrase"], p["once"], row.t1, row.t2, p["first"] + a, keys[a:b].tobytes()))
                    if len(rows) >= MANY:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    asked = contested.groupBy("t1", "t2").agg(F.collect_list(F.struct("first", "last", "trigger", "phrase", "once", "many")).alias("phrases"))
    schema = "trigger long, band int, part long, phrase long, once boolean, t1 long, t2 long, first int, keys binary"
    # All columns go along, so that this join and the last one share a shuffle of the texts.
    return texts.join(asked, ["t1", "t2"]).mapInPandas(hashed, schema)


def shared_strings(bands: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges of phrases found once whose strings stand in another phrase too."""
    bands = bands.drop_duplicates([*GROUP, "phrase"])
    sizes = bands["keys"].map(len).to_numpy(dtype=np.int64) // 8  # also where there are no bands
    keys = np.frombuffer(b"".join(bands["keys"]), dtype=np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared = np.zeros(len(keys), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    shared &= np.repeat(bands["once"].to_numpy(), sizes)
    row = np.repeat(np.arange(len(bands)), sizes)
    place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bands["first"].to_numpy()[row]
    hit, at = row[shared], place[shared]
    starts = np.flatnonzero((np.diff(hit, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    ends = np.append(starts[1:], len(hit)) - 1 if len(hit) else starts
    own = bands.iloc[hit[starts]]
    return pd.DataFrame({"t1": own["t1"].to_numpy(), "t2": own["t2"].to_numpy(), "a": at[starts], "b": at[ends] + length})


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Byte ranges ``a`` up to ``b`` of each text ``t1``, ``t2`` that repeated strings cover."""
    parsed = parse(texts, length)
    seen = parsed.groupBy("trigger").agg(F.count("*").alias("n"), (F.min("phrase") != F.max("phrase")).alias("differ")).where("n > 1")
    seen = seen.withColumn("many", F.col("n") > MANY)
    # Joined from its checkpoint, so that the planner may split a trigger found very often.
    often = parsed.join(seen.drop("n").checkpoint(), "trigger").checkpoint()
    place = F.struct("t1", "t2", "first", "last")
    classes = often.where("differ").groupBy("trigger", "phrase", "many").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    classes = classes.checkpoint()
    contested = classes.select("place.*", "trigger", "phrase", (F.col("n") == 1).alias("once"), "many")
    bands = string_bands(texts, contested, length).repartition(*GROUP).sortWithinPartitions(*GROUP)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held.iloc[-1]
            open_group = np.logical_and.reduce([(held[c] == last[c]).to_numpy() for c in GROUP])
            yield shared_strings(held[~open_group], length)
            held = held[open_group]
            if last["part"] and held["phrase"].nunique() > 1:
                # All these strings are equal, so one of them is enough to tell those to come.
                yield shared_strings(held, length)
                held = held.iloc[:1].assign(once=False)
        if held is not None:
            yield shared_strings(held, length)

    partly = bands.mapInPandas(compared, "t1 long, t2 long, a int, b int")
    twice = classes.where("n > 1").select("trigger", "phrase")
    whole = often.where("not differ").unionByName(often.where("differ").join(twice, ["trigger", "phrase"], "left_semi"))
    whole = whole.select("t1", "t2", F.col("first").alias("a"), (F.col("last") + length).alias("b"))
    return whole.unionByName(partly)


def remove_repeats(documents: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` UTF-8 bytes that
    starts anywhere else in the corpus too, in the same document or another.

    Matches never cross documents and are judged on the texts as given. All
    columns are returned but the text, and ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed ranges) and ``kept``, the bytes that are
    left, which may begin or end within a character. Columns that have one of
    these names are replaced. A null text is an empty one; repeated rows repeat
    each other's strings."""
    others = [c for c in documents.columns if c not in (text, "n_bytes", "n_removed", "n_spans", "kept")]
    filled = F.coalesce(F.col(text), F.lit(""))
    own = F.struct(*others) if others else F.lit(None)
    texts = documents.select(
        filled.alias("text"), own.alias("own"), F.xxhash64(filled).alias("t1"), F.xxhash64(F.lit(1), filled).alias("t2")
    )
    ranges = repeated_ranges(texts, length).groupBy("t1", "t2").agg(F.collect_set(F.struct("a", "b")).alias("_ranges"))

    @F.pandas_udf("struct<removed: long, spans: long, kept: binary>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, ranges):
            if text is None:
                rows.append((0, 0, None))
                continue
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edges, [r["a"] for r in own], 1)
            np.add.at(edges, [r["b"] for r in own], -1)
            covered = np.cumsum(edges[:-1]) > 0
            spans = np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1)
            rows.append((int(covered.sum()), spans, data[~covered].tobytes()))
        return pd.DataFrame(rows, columns=["removed", "spans", "kept"])

    joined = texts.join(ranges, ["t1", "t2"], "left")
    hit = F.col("_ranges").isNotNull()
    joined = joined.withColumn("_cut", cut(F.when(hit, F.col("text")), F.col("_ranges")))
    return joined.select(
        *[F.col("own")[c].alias(c) for c in others],
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("_cut.removed", F.lit(0)).alias("n_removed"),
        F.coalesce("_cut.spans", F.lit(0)).alias("n_spans"),
        F.when(hit, F.col("_cut.kept")).otherwise(F.encode("text", "UTF-8")).alias("kept"),
    )
