"""Stretches of words that repeat with a period, such as a phrase said over
and over.

A document's words become a run-length grammar by recompression: blocks of one
symbol and then pairs of neighbours are replaced by new symbols, in turns.
Equal stretches get equal symbols but for a few at their ends, so how far two
places of a text agree is read off the grammar in a number of steps that grows
with the logarithm of the answer. For each period only places on a grid as
coarse as the period are tried, which is enough to meet every long run.

Everything is done per document within a task; nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litlake.llm.tokens import slices

#: Words are parted by ASCII white space.
WORD = re.compile(r"\S+", re.ASCII)
SPACE = r"[\x20\x09-\x0D]+"
#: A run has at least this many words, and its period this many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Places of the grid, or extensions, that are worked on at a time.
PLACES = 1 << 21


@dataclass
class Level:
    """The symbols of one level and how those of the next are made of them."""

    symbols: np.ndarray
    above: np.ndarray  # for each symbol, the one of the next level that holds it
    first: np.ndarray  # for each symbol of the next level, where it begins; one more at the end
    blocks: bool  # whether the next level replaces blocks of one symbol, or pairs


def _named(keys: np.ndarray, names: int) -> np.ndarray:
    """New symbols from ``names`` on, equal for equal keys."""
    return names + np.unique(keys, return_inverse=True)[1]


def recompressed(symbols: np.ndarray) -> list[Level]:
    """The levels of a grammar, up to one without any symbol twice."""
    levels, blocks, random = [], True, np.random.default_rng(11)
    distinct, symbols = np.unique(symbols, return_inverse=True)
    while len(distinct) < len(symbols):
        names = len(distinct)
        starts = np.ones(len(symbols), dtype=bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            # Two random halves of the alphabet: a pair starts in one and ends in the other.
            left = random.random(names) < 0.5
            starts[1:] = ~(left[symbols[:-1]] & ~left[symbols[1:]])
        first = np.flatnonzero(starts)
        size = np.diff(np.r_[first, len(symbols)])
        made = symbols[first]
        several = np.flatnonzero(size > 1)
        if len(several):
            second = size[several] if blocks else symbols[first[several] + 1]
            made[several] = _named(made[several] * (int(second.max()) + 1) + second, names)
        levels.append(Level(symbols, np.cumsum(starts) - 1, np.r_[first, len(symbols)], blocks))
        distinct, symbols = np.unique(made, return_inverse=True)
        blocks = not blocks
    return levels


def _left(level: Level, at: np.ndarray, back: bool) -> np.ndarray:
    """Symbols from ``at`` to the edge of the symbol above, itself included."""
    above = level.above[at]
    return at - level.first[above] + 1 if back else level.first[above + 1] - at


def _at_edge(level: Level, at: np.ndarray, back: bool) -> np.ndarray:
    above = level.above[at]
    return (level.first[above + 1] - 1 if back else level.first[above]) == at


def _agree(level: Level, a: np.ndarray, b: np.ndarray, back: bool, climb: bool) -> np.ndarray:
    """Move the places ``a`` and ``b`` on while their symbols are equal; with
    ``climb`` only until both stand at an edge of the level above. Returns
    which of them do."""
    moving = np.arange(len(a))
    edge = np.zeros(len(a), dtype=bool)
    while len(moving):
        x, y = a[moving], b[moving]
        if climb:
            both = _at_edge(level, x, back) & _at_edge(level, y, back)
            edge[moving[both]] = True
            moving, x, y = moving[~both], x[~both], y[~both]
        equal = level.symbols[x] == level.symbols[y]
        moving, x, y = moving[equal], x[equal], y[equal]
        steps = np.minimum(_left(level, x, back), _left(level, y, back)) if level.blocks else 1
        a[moving] += -steps if back else steps
        b[moving] += -steps if back else steps
    return edge


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from the places ``a`` and ``b`` on are equal, or with
    ``back`` up to them. ``a`` and ``b`` differ, and symbols that occur only
    once stand at both ends of the text."""
    x, y = a.copy(), b.copy()
    reached = np.zeros(len(a), dtype=np.int64)
    active = np.arange(len(a))
    for number, level in enumerate(levels):  # up, as long as all is equal
        own, other = x[active], y[active]
        edge = _agree(level, own, other, back, climb=True)
        x[active], y[active] = np.where(edge, level.above[own], own), np.where(edge, level.above[other], other)
        active = active[edge]
        reached[active] = number + 1
        if not len(active):
            break
    for number in range(len(levels) - 1, -1, -1):  # and down to the first difference
        level = levels[number]
        lower = reached > number
        for at in (x, y):
            at[lower] = level.first[at[lower] + 1] - 1 if back else level.first[at[lower]]
        here = np.flatnonzero(reached >= number)
        own, other = x[here], y[here]
        _agree(level, own, other, back, climb=False)
        x[here], y[here] = own, other
    return a - x if back else x - a


def grid_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a run may lie. A run of ``n`` words with
    period ``q`` has ``n - q`` words in a row that recur ``q`` later, so one of
    them stands on a grid of that width, and all of the ``q`` before or after it
    recur too, of which two are looked at."""
    count = len(words)
    periods = np.arange(1, count // LEAST_TIMES + 1)
    width = np.maximum(LEAST_WORDS - periods, (LEAST_TIMES - 1) * periods)
    tried = np.cumsum(-(-(count - periods) // width))
    found = []
    start = 0
    while start < len(periods):
        stop = max(start + 1, np.searchsorted(tried, (tried[start - 1] if start else 0) + PLACES, "right"))
        own, before = tried[start:stop], tried[start - 1] if start else 0
        sizes = np.diff(np.r_[before, own])
        q = np.repeat(periods[start:stop], sizes)
        at = (np.arange(len(q)) - np.repeat(own - sizes - before, sizes)) * np.repeat(width[start:stop], sizes)
        recurs = words[at] == words[at + q]
        at, q = at[recurs], q[recurs]
        sides = np.zeros(len(at), dtype=bool)
        for side in (-1, 1):
            inside = (at + side * q >= 0) & (at + (side + 1) * q < count)
            for near in (side * q, side * (q // 2)):
                place = np.where(inside, at + near, 0)
                inside &= words[place] == words[place + q]
            sides |= inside
        found.append(np.stack([at, q])[:, sides])
        start = stop
    return tuple(np.concatenate(found, axis=1))


def periodic_runs(texts: list[list]) -> list[np.ndarray]:
    """For each list of words the rows ``start``, ``length``, ``period`` of all
    its runs, by start and period."""
    known = {word: number for number, word in enumerate(set(chain.from_iterable(texts)))}
    runs = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    held, at, periods, owner, begin = [], [], [], [], 1
    for number, text in enumerate(texts):
        if len(text) < LEAST_WORDS:
            continue
        words = np.fromiter(map(known.__getitem__, text), np.int64, len(text))
        places, q = grid_places(words)
        if len(places):
            held.append((number, begin, words))
            at.append(places + begin)
            periods.append(q)
            owner.append(np.full(len(q), len(held) - 1))
            begin += len(words) + 1
    if not held:
        return runs
    # Each document has an alphabet of its own, and symbols found nowhere else stand between them.
    whole = np.empty(begin, dtype=np.int64)
    whole[0] = -1
    for place, (_, start, words) in enumerate(held):
        whole[start : start + len(words)] = words + place * len(known)
        whole[start + len(words)] = -2 - place
    levels = recompressed(whole)
    at, periods, owner = np.concatenate(at), np.concatenate(periods), np.concatenate(owner)
    found = []
    for i in range(0, len(at), PLACES):
        a, q = at[i : i + PLACES], periods[i : i + PLACES]
        before = common_length(levels, a - 1, a + q - 1, back=True)
        length = before + common_length(levels, a, a + q) + q
        long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * q)
        rows = np.stack([owner[i : i + PLACES], a - before, length, q], axis=1)[long]
        found.append(np.unique(rows, axis=0))
    rows = np.unique(np.concatenate(found), axis=0)
    # A run is found with multiples of its period too; the smallest comes first.
    rows = rows[np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]] if len(rows) else rows
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    edges = np.searchsorted(rows[:, 0], np.arange(len(held) + 1))
    for (number, start, _), a, b in zip(held, edges, edges[1:]):
        runs[number] = rows[a:b, 1:] - [start, 0, 0]
    return runs


def collapsed(text: str, runs: np.ndarray) -> str:
    """The text with only the first period of each run. A word that any run
    repeats goes, with the white space after it."""
    starts = np.array([*(w.start() for w in WORD.finditer(text)), len(text)])
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[: len(starts) - 1] == 0
    edges = np.flatnonzero(np.diff(np.r_[False, kept, False].astype(np.int8)))
    return text[: starts[0]] + "".join(text[starts[a] : starts[b]] for a, b in edges.reshape(-1, 2))


def collapse_runs(documents: DataFrame, text: str = "text", output: str = "runs") -> DataFrame:
    """Find all periodic runs of every whole text and keep one period of each.

    A run is a stretch of words whose smallest period fits LEAST_TIMES times
    into it, LEAST_WORDS long at least, that goes on with that period at neither
    end. ``output`` lists them as ``start`` (word number from 0), ``length`` and
    ``period`` in words, by start, then period. ``text`` loses the words that
    repeat earlier ones of their run; a text without runs stays as it is, a null
    one null, and both have an empty list. Other columns and repeated rows pass
    through; an existing column named ``output`` is replaced."""

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, text string")
    def searched(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for part in slices(batch.fillna("").tolist()):
            for own, runs in zip(part, periodic_runs([t.encode().split() for t in part])):
                rows.append((*runs.T.copy(), collapsed(own, runs) if len(runs) else None))
        return pd.DataFrame(rows, columns=["start", "length", "period", "text"])

    found = documents.select(F.struct("*").alias("row"), searched(F.col(text)).alias("found"))
    kept = [F.coalesce("found.text", F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns if c != output]
    return found.select(*kept, F.arrays_zip("found.start", "found.length", "found.period").alias(output))


def most_repeated(runs: Column) -> Column:
    """The run with the most repetitions, by exact comparison; among equals the
    one that starts first, then the one with the smallest period."""

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*[F.when(d != 0, F.signum(d).cast("int")) for d in (more, a["start"] - b["start"], a["period"] - b["period"])], F.lit(0))

    return F.try_element_at(F.array_sort(runs, order), F.lit(1))


def run_digests(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the most repeated one, and
    digests of all runs and of the words left after collapsing them."""
    found = collapse_runs(documents.select(id, text), text).withColumn("best", most_repeated(F.col("runs")))
    spelled = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    words = F.regexp_replace(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r")), SPACE, " ")
    return found.select(
        id,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(spelled, ""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
    )
