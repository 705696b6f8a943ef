"""Packing documents into training sequences of several permitted lengths.

Each task packs the documents it reads, a bounded number of words at a time,
so nothing is shuffled and a lost task is simply run again. Within such a
load the longest pieces go first. A piece goes to the open sequence that it
fills best; where none has room, a new one of the length whose expected cost
per packed word is lowest is opened. At the end every sequence shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths, in words.
LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence in training: a fixed share, one for each word, and
#: attention, which grows with the square and equals the linear part here.
OVERHEAD, ATTENTION = 128, 8192
#: Words are parted by ASCII white space.
WORD = re.compile(r"\S+", re.ASCII)
#: Characters per word of a load at which it is packed before it has all its words.
WIDEST = 32


def best_length(size: int, remaining: Sequence[int], lengths: Sequence[int]) -> int:
    """The length to open for a piece of ``size`` words: the one with the
    lowest cost per word once the pieces still to come, longest first, have
    filled it as far as they fit. ``remaining`` holds their sizes, ascending."""
    best, lowest = lengths[-1], float("inf")
    for length in lengths:
        if length < size:
            continue
        room, at = length - size, len(remaining)
        while room and at and (at := bisect_left(remaining, room + 1, 0, at)):
            room -= remaining[at - 1]
            at -= 1
        cost = (OVERHEAD + length + length**2 / ATTENTION) / (length - room)
        if cost < lowest:
            best, lowest = length, cost
    return best


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int]]:
    """The sequence number of each piece, and each sequence's length.

    No piece may exceed the longest length. Empty pieces take no room and lie in
    the first sequence; where there are no others, it has the shortest length."""
    order = sorted((i for i, size in enumerate(sizes) if size), key=lambda i: -sizes[i])
    if not order:
        return [0] * len(sizes), [lengths[0]] * bool(sizes)
    remaining = sorted(sizes[i] for i in order)
    place, opened, used = [0] * len(sizes), [], []
    free: list[tuple[int, int]] = []  # room left and number of each open sequence, ascending
    for i in order:
        size = remaining.pop()
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, number = free.pop(at)
        else:
            room, number = best_length(size, remaining, lengths), len(opened)
            opened.append(room)
            used.append(0)
        place[i] = number
        used[number] += size
        if room > size:
            insort(free, (room - size, number))
    return place, [lengths[bisect_left(lengths, n)] for n in used]


def pieces(texts: list[str | None], longest: int) -> list[tuple[int, int, int, str]]:
    """Row, first word, number of words and text of each piece. A text of more
    than ``longest`` words is cut where a word starts, so its pieces joined
    are the text again. A text without words is one piece."""
    found = []
    for row, text in enumerate(texts):
        text = text or ""
        count = len(text.encode().split())
        cuts = [0]
        if count > longest:
            cuts += [word.start() for word in islice(WORD.finditer(text), longest, None, longest)]
        for number, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(text)])):
            found.append((row, number * longest, min(longest, count - number * longest), text[a:b]))
    return found


def pack(
    documents: DataFrame, lengths: Sequence[int] = LENGTHS, load: int = 2_000_000, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document piece: its id, ``start`` (first word),
    ``n_words``, ``piece`` (that stretch of the text, white space included),
    ``sequence_id``, ``offset`` within the sequence and ``length``, the
    sequence's permitted length.

    ``load`` bounds the words packed together, and so a task's memory. Null,
    empty and blank texts are pieces of no words; repeated rows are packed
    each time; null ids stay null."""
    lengths = sorted(lengths)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) << 40
        held: list[tuple] = []
        words = characters = 0

        def flush() -> pd.DataFrame:
            nonlocal first, held, words, characters
            place, length = best_fit([p[2] for p in held], lengths)
            filled = [0] * len(length)
            rows = []
            for (own, start, size, piece), number in zip(held, place):
                rows.append((own, start, size, piece, first + number, filled[number], length[number]))
                filled[number] += size
            first, held, words, characters = first + len(length), [], 0, 0
            return pd.DataFrame(rows, columns=["id", "start", "n_words", "piece", "sequence_id", "offset", "length"])

        for batch in batches:
            ids = batch["id"].tolist()
            for row, start, size, piece in pieces(batch["text"].tolist(), lengths[-1]):
                held.append((None if pd.isna(ids[row]) else int(ids[row]), start, size, piece))
                words += size
                characters += len(piece)
                if words >= load or characters >= WIDEST * load:
                    yield flush()
        if held:
            yield flush()

    schema = "id long, start int, n_words int, piece string, sequence_id long, offset int, length int"
    given = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return given.mapInPandas(packed, schema).withColumnRenamed("id", id)
