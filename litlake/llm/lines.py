"""Lines repeated across documents, dropped in all but one of them.

Hashes of the lines are range-partitioned together with their document, so
that even one line found in a third of all documents spreads over many
tasks, and sorted by hash, document and position. One streaming pass over
the sorted rows sees the documents of each line in order and settles all
lines that lie within a batch; only lines that reach over its edges are
settled afterwards from their summed counts. The result is a compressed
bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.llm.names import unused

#: ASCII white space, stripped from both ends of a line.
BLANK = b" \t\n\v\f\r"
#: Stands for a missing document id: smaller than every other.
NO_ID = -(2**63)


def code_points(line: bytes) -> int:
    return len(line) if line.isascii() else len(line.decode())


def line_hashes(documents: DataFrame, min_length: int, id: str, text: str) -> DataFrame:
    """``doc``, ``own`` (hash of the text), ``pos`` and the 128-bit hash
    ``h1``, ``h2`` of every line whose key has ``min_length`` code points."""
    doc = F.coalesce(F.col(id).cast("long"), F.lit(NO_ID))
    given = documents.select(doc.alias("doc"), F.xxhash64(text).alias("own"), F.col(text).alias("text"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, positions, digests = [], [], []
            for row, text in enumerate(batch["text"]):
                for position, line in enumerate((text or "").encode().lower().split(b"\n")):
                    key = line.strip(BLANK)
                    if len(key) >= min_length and code_points(key) >= min_length:
                        rows.append(row)
                        positions.append(position)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            found = batch[["doc", "own"]].iloc[rows]
            yield pd.DataFrame({
                "doc": found["doc"].to_numpy(), "own": found["own"].to_numpy(),
                "pos": np.array(positions, dtype=np.int32), "h1": halves[:, 0], "h2": halves[:, 1],
            })

    return given.where("text is not null").mapInPandas(hashed, "doc long, own long, pos int, h1 long, h2 long")


def settle(batches: Iterator[pd.DataFrame], min_documents: int) -> Iterator[pd.DataFrame]:
    """Stream rows sorted by hash and descending document. ``state`` is 1 for
    a line to drop, 0 for a line at a batch's edge whose count is not known
    yet; rows of state 2 carry such a line's documents counted so far."""
    previous = None
    for batch in batches:
        h1, h2, doc = (batch[c].to_numpy() for c in ("h1", "h2", "doc"))
        new_line = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
        new_document = new_line | np.r_[True, doc[1:] != doc[:-1]]
        if previous == (h1[0], h2[0], doc[0]):
            new_document[0] = False  # counted in the batch before
        previous = (h1[-1], h2[-1], doc[-1])
        starts = np.flatnonzero(new_line)
        sizes = np.diff(np.r_[starts, len(batch)])
        documents = np.add.reduceat(new_document.astype(np.int64), starts)
        at_edge = np.zeros(len(starts), dtype=bool)
        at_edge[[0, -1]] = True
        repeated = np.repeat((documents >= min_documents) & ~at_edge, sizes)
        drop = repeated & (doc != np.repeat(doc[starts], sizes))
        unknown = np.repeat(at_edge, sizes)
        decided = batch[drop | unknown].assign(state=np.where(unknown, 0, 1)[drop | unknown], documents=0)
        edges = batch.iloc[starts[at_edge]].assign(state=2, documents=documents[at_edge])
        yield pd.concat([decided, edges])


def keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents that lose lines: ``doc``, ``own`` (hash of the text),
    ``n_dropped`` and ``keep``, a zlib-compressed bitmap with a 1 for each
    kept line. It ends with the byte of the last dropped line; later lines
    stay."""
    hashes = line_hashes(documents, min_length, id, text).checkpoint()  # sampled for the ranges, then sorted
    order = [F.col("h1"), F.col("h2"), F.desc("doc")]
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = hashes.repartitionByRange(partitions, *order).sortWithinPartitions(*order, "own", "pos")
    schema = "doc long, own long, pos int, h1 long, h2 long, state int, documents long"
    seen = dealt.mapInPandas(lambda batches: settle(batches, min_documents), schema).checkpoint()
    counts = seen.where("state = 2").groupBy("h1", "h2").agg(F.sum("documents").alias("total"), F.max("doc").alias("last"))
    counts = counts.where(F.col("total") >= min_documents)
    late = seen.where("state = 0").join(counts, ["h1", "h2"]).where("doc <> last")
    dropped = seen.where("state = 1").select("doc", "own", "pos").unionByName(late.select("doc", "own", "pos"))

    @F.pandas_udf("binary")
    def packed(positions: pd.Series) -> pd.Series:
        def bitmap(dropped: np.ndarray) -> bytes:
            keep = np.ones((dropped.max() // 8 + 1) * 8, dtype=bool)  # whole bytes, so no padding
            keep[dropped] = False
            return zlib.compress(np.packbits(keep).tobytes())

        return positions.map(bitmap)

    lost = dropped.groupBy("doc", "own").agg(F.collect_set("pos").alias("lost"))
    return lost.select("doc", "own", F.size("lost").cast("long").alias("n_dropped"), packed("lost").alias("keep"))


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop lines found in many documents from all but the last of them.

    Lines are compared without white space at their ends and with A-Z in
    lower case. One of at least ``min_length`` code points that occurs in at
    least ``min_documents`` documents stays only in the document with the
    largest id, there at every place. All columns are returned, with the
    remaining lines in ``text`` and the new columns ``n_lines`` and
    ``n_dropped``. A null text stays null and counts as one empty line. Rows
    with the same id count as one document; a null id is one more id, the
    smallest."""
    bitmaps = keep_bitmaps(documents, min_length, min_documents, id, text)
    doc, own, dropped, keep = unused(documents.columns, "_doc", "_own", "_dropped", "_keep")
    bitmaps = bitmaps.toDF(doc, own, dropped, keep)
    same = (F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)) == F.col(doc)) & (F.xxhash64(text) == F.col(own))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
        def cut(text: str, packed: bytes) -> str:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))[: len(lines)].tolist()
            return "\n".join([line for line, bit in zip(lines, keep) if bit] + lines[len(keep) :])

        return pd.Series([cut(t, b) if b else None for t, b in zip(texts, bitmaps)], dtype="object")

    joined = documents.join(bitmaps, same, "left")
    touched = F.col(keep).isNotNull()
    lines = F.size(F.split(text, "\n", -1))
    return joined.select(
        *[c for c in documents.columns if c not in (text, "n_lines", "n_dropped")],
        F.when(touched, kept(F.when(touched, F.col(text)), keep)).otherwise(F.col(text)).alias(text),
        F.when(F.isnull(text), 1).otherwise(lines).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).alias("n_dropped"),
    )
