"""Small made-up corpora with missing values, repeats and odd texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, own string, block int"


def corpus(size: int = 60) -> list[tuple]:
    """Invented documents: random words, copies, shared lines and passages, a
    very long text, empty and null ones, repeated rows and a missing id."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeéß", k=pick.randint(1, 7)))
    passage = " ".join(word() for _ in range(120))
    line = "The same Line of at least forty code points é"
    rows = []
    for i in range(size):
        text = "\n".join(" ".join(word() for _ in range(pick.randint(0, 40))) for _ in range(pick.randint(1, 5)))
        if i % 4 == 0:
            text += f"\n  {line if i % 8 else line.replace('Same', 'same').replace('L', 'l')}\t\n{i}"
        if i % 5 == 0:
            text = f"{i} {passage} {text}"
        rows.append((i, text, "en", f"s{i % 4}", len(text)))
    rows += [(size, rows[5][1], "en", "s1", None), (size + 1, rows[5][1] + " x", None, "s1", 1)]
    rows += [(size + 2, None, None, None, None), (size + 3, "", "en", "s0", 0), (size + 4, " \n\t ", "de", "s0", 4)]
    rows += [(None, "no id here", "en", "s2", 10), (size + 5, "ab " * 30_000, "en", "hot", 90_000)]
    rows += [rows[7], rows[7]]
    return [(*r, "clash", 1) for r in rows]


@pytest.fixture(scope="session")
def documents(spark):
    """The corpus as a table, with extra columns named like internal ones."""
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
