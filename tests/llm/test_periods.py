"""Periodic runs of words against a search by definition."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from litlake.llm import periods
from tests.llm.conftest import corpus


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(pick: random.Random) -> list[str]:
    """Made-up words in which phrases of many lengths are repeated, some within others."""
    words = []
    while len(words) < pick.randint(0, 400):
        phrase = pick.choices("abc", k=pick.randint(1, 14))
        if pick.random() < 0.3:
            phrase = phrase * pick.randint(2, 5) + pick.choices("abcd", k=1)
        words += phrase * pick.choice([1, 1, 2, 3, 5, 9]) + phrase[: pick.randint(0, len(phrase))]
        words += pick.choices("abcdefgh", k=pick.choice([0, 0, 1, 5]))
    return words


def test_runs_equal_a_search_by_definition():
    pick = random.Random(4)
    texts = [repetitive(pick) for _ in range(300)] + [["x"] * n for n in (0, 1, 23, 24, 25, 2000)] + [list("ab") * 700]
    expected = [runs_by_definition(t) for t in texts]
    assert sum(map(len, expected)) > 300
    assert [list(map(tuple, r.tolist())) for r in periods.periodic_runs(texts)] == expected


@pytest.mark.parametrize("back", [False, True])
def test_common_length_on_repetitive_symbols(back):
    random = np.random.default_rng(1)
    for alphabet in (1, 2, 3, 9):
        symbols = np.r_[-1, random.integers(0, alphabet, 500), random.integers(0, alphabet, 7).repeat(9), np.tile(random.integers(0, alphabet, 11), 30), -2]
        a, b = random.integers(1, len(symbols) - 1, (2, 4000))
        a, b = a[a != b], b[a != b]
        found = periods.common_length(periods.recompressed(symbols), a, b, back)
        step = -1 if back else 1
        for x, y, n in zip(a, b, found):
            known = 0
            while symbols[x + known * step] == symbols[y + known * step]:
                known += 1
            assert n == known


def test_places_are_tried_in_parts(monkeypatch):
    pick = random.Random(6)
    texts = [repetitive(pick) for _ in range(40)]
    whole = periods.periodic_runs(texts)
    monkeypatch.setattr(periods, "PLACES", 50)
    assert all(np.array_equal(a, b) for a, b in zip(whole, periods.periodic_runs(texts)))


def test_collapsed_texts_and_digests(spark, documents, nothing):
    pick = random.Random(8)
    texts = {i: " \n".join(repetitive(pick)) for i in range(40)} | {-1: None, -2: "", -3: " \t "}
    texts |= {-4: "\n a\tb  " * 20 + "end\n", -5: "é\x85  " * 30}
    given = spark.createDataFrame([(i, t, "kept", 1) for i, t in texts.items()], "doc_id long, text string, runs string, row int")
    rows = {r.doc_id: r for r in periods.collapse_runs(given).collect()}
    assert rows[-1].text is None and rows[-2].text == "" and rows[-3].text == " \t " and rows[-1].runs == []
    assert rows[-4].text == "\n a\tb  \n end\n" and rows[-4].row == 1
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in periods.run_digests(given).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = runs_by_definition(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.runs_sha256 == digest("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert row.collapsed_sha256 == digest(" ".join(w for i, w in enumerate(words) if i not in gone))
    assert periods.collapse_runs(documents).count() == len(corpus())
    assert periods.run_digests(nothing).count() == 0
