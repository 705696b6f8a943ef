"""Web archives with an index, and reading chosen records back.

Every task writes the pages it has into WARC files of its own, each record
compressed by itself, and returns one index row per record: where it lies, its
URL and its payload's digest. Records are read by that index: sorted by place,
neighbours are fetched together in one read, and nothing else is touched.

Archives are files beside Spark's own, opened through pyarrow, so their folder
must be one that pyarrow reaches on every executor: a shared mount, S3, GCS or
HDFS. A task that is run again writes new files, and the index names only those
of attempts that succeeded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes after which a task starts another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes between two records that are read over rather than skipped, and those of one read.
GAP, READ = 1 << 16, 1 << 22
#: Bytes of records that one task reads at most.
TASK_BYTES = 1 << 27
#: Parts into which the copies of one payload are dealt.
PARTS = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """The payload's digest and a WARC record of one page. With ``refers_to``,
    the page that holds the same payload, it has the HTTP headers only."""
    found = digest(payload)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id is None else id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{found}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return found, b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """What a record of a page says. The payload of a response must have the
    size and digest that its headers name."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    names = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(names["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    known = names["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = names["WARC-Type"]
    if kind == "response" and (len(payload) != size or digest(payload) != known):
        raise ValueError(f"damaged record {names['WARC-Record-ID']}")
    page = lambda name: int(n) if (n := names.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {
        "id": page("WARC-Record-ID"), "url": names.get("WARC-Target-URI"), "record_type": kind, "refers_to": page("WARC-Refers-To"),
        "payload_bytes": size, "payload_digest": known, "payload": payload.decode() if kind == "response" else None,
    }


def with_originals(pages: DataFrame, least: int) -> DataFrame:
    """Add ``original``, the largest id among rows with the same payload, to all
    others of them. ``pages`` has ``id`` and ``payload``.

    Rows are dealt out by payload and id, and a payload's largest id is sent to
    the parts in which it has rows, so a very common one burdens no task."""
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")
    keyed = pages.withColumns({"sha1": F.unhex(F.sha1("payload")), "part": part})
    large = keyed.where(F.octet_length("payload") >= least)
    by_part = large.groupBy("sha1", "part").agg(F.max("id").alias("last"), F.count("*").alias("rows"))
    originals = by_part.groupBy("sha1").agg(F.max("last").alias("last"), F.sum("rows").alias("rows"), F.collect_set("part").alias("parts"))
    originals = originals.where("rows > 1").select("sha1", "last", F.explode("parts").alias("part"))
    joined = keyed.join(originals, ["sha1", "part"], "left")
    return joined.select(*pages.columns, F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last")).alias("original"))


def write_archives(
    pages: DataFrame, folder: str, least: int = 0, captured: datetime | None = None,
    id: str = "page_id", url: str = "url", payload: str = "html",
) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` and return their
    index, kept there too: ``id``, ``url``, ``payload_digest``, ``record_type``,
    ``archive`` (a file), ``offset`` and ``length``.

    Of all pages with equal payloads of at least ``least`` bytes the one with the
    largest id is a ``response``, and the others are each a ``revisit`` that refers
    to it. Rows that repeat the largest id are responses too; those without an
    id revisit it, or are responses if there is no id at all. A null payload is
    an empty one. ``captured`` is the date of all records, now by default."""
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    given = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        archive, name, at = None, "", 0
        for batch in batches:
            rows = []
            for own, address, text, original in zip(batch["id"], batch["url"], batch["payload"], batch["original"]):
                if archive is None or at >= ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = system.open_output_stream(f"{root}/{name}", compression=None)
                original = None if pd.isna(original) else int(original)
                own = None if pd.isna(own) else int(own)
                found, raw = record(own, address, text.encode(), original, date)
                raw = gzip.compress(raw, 6, mtime=0)
                archive.write(raw)
                rows.append((own, address, found, "response" if original is None else "revisit", name, at, len(raw)))
                at += len(raw)
            yield pd.DataFrame(rows, columns=["id", "url", "payload_digest", "record_type", "archive", "offset", "length"]).astype({"id": "Int64"})
        if archive is not None:
            archive.close()

    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    with_originals(given, least).mapInPandas(written, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(chosen: DataFrame, folder: str) -> DataFrame:
    """The records that some rows of an index name, read from their archives:
    ``id``, ``url``, ``record_type``, ``refers_to``, the whole payload's
    ``payload_bytes`` and ``payload_digest``, and ``payload`` (null for revisits).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places = [*zip(batch["archive"], batch["offset"].tolist(), batch["length"].tolist())]
            while places:
                name, start, length = places[0]
                end, count = start + length, 1
                for other, offset, size in places[1:]:
                    if other != name or offset > end + GAP or offset + size > start + READ:
                        break
                    end, count = max(end, offset + size), count + 1
                with system.open_input_file(f"{root}/{name}") as archive:
                    archive.seek(start)
                    raw = archive.read(end - start)
                rows = [parsed(gzip.decompress(raw[a - start : a - start + n])) for _, a, n in places[:count]]
                yield pd.DataFrame(rows).astype({"id": "Int64", "refers_to": "Int64"})
                places = places[count:]

    schema = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
    order = ["archive", "offset"]
    places = chosen.select(*order, "length")
    # Index rows are tiny whatever they stand for, so the number of tasks is set by the records' size.
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(chosen.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
    return places.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInPandas(read, schema)
