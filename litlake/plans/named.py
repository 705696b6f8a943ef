"""Saved analytical queries: files of SQL text over the registered Silver
tables, run one by one or all together, each result saved as CSV.

A file's name is its query's name and its first comment line the description,
so a new query is a new file."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from litlake.sources.lake import write_snapshot

#: The queries that come with the library.
FOLDER = Path(__file__).parent.parent / "saved"
RUN_SCHEMA = "consulta string, linhas bigint, descricao string"


@dataclass(frozen=True)
class SavedQuery:
    name: str
    description: str
    text: str


def saved_queries(folder: Path | str = FOLDER) -> dict[str, SavedQuery]:
    """All queries of a folder by name."""
    found = {}
    for path in sorted(Path(folder).glob("*.sql")):
        text = path.read_text(encoding="utf-8")
        comments = [line.strip()[2:].strip() for line in text.splitlines() if line.strip().startswith("--")]
        found[path.stem] = SavedQuery(path.stem, comments[0] if comments else "", text)
    return found


def list_queries(spark: SparkSession, folder: Path | str = FOLDER) -> DataFrame:
    """The saved queries with their descriptions."""
    return spark.createDataFrame([(q.name, q.description) for q in saved_queries(folder).values()],
                                 "consulta string, descricao string")


def run_saved(spark: SparkSession, name: str, export_dir: str, folder: Path | str = FOLDER) -> DataFrame:
    """Run one saved query by name, or every query for 'all', saving each
    result as CSV with a header in a folder named by query and run time.
    An unknown name raises before anything runs."""
    known = saved_queries(folder)
    if name != "all" and name not in known:
        raise KeyError(f"unknown saved query {name!r}; known: {', '.join(known)}")
    runs = []
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    for q in known.values() if name == "all" else [known[name]]:
        # A report is small and ordered: one CSV file keeps its row order.
        rows = write_snapshot(spark.sql(q.text), f"{export_dir.rstrip('/')}/{q.name}_{stamp}", fmt="csv", single_file=True)
        runs.append((q.name, rows, q.description))
    return spark.createDataFrame(runs, RUN_SCHEMA)
