"""The audit of filters against running every order of them one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from litlake.llm import interactions
from tests.llm.conftest import SCHEMA, corpus

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def failed(text: str) -> set[str]:
    words = WORDS(text)
    return {
        name
        for name, fails in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
        }.items()
        if fails
    }


def test_every_order_equals_running_the_filters(spark, monkeypatch):
    monkeypatch.setattr(interactions, "COPIES", 3)
    pick = random.Random(9)
    word = lambda: "".join(pick.choices(["a", "b", "c", "A", "%", "é"], [9, 9, 9, 2, 0.02, 3], k=5))
    rows = corpus() + [(100 + i, " ".join(word() for _ in range(pick.choice([20, 150]))), pick.choice(["en", "fr", ""]), "s", 1, "", i) for i in range(60)]
    rows += [(300 + i, rows[pick.randrange(70, 80)][1], "fr", "s", 1, "", i) for i in range(30)]
    marks = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 330, 2)] + [(None, 1, 1), (4, 1, 1), (4, 0, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    given = spark.createDataFrame(rows, SCHEMA).repartition(4)
    smallest = {}
    for id, text, *_ in rows:
        if id is not None:
            smallest[text or ""] = min(id, smallest.get(text or "", id))
    expected = Counter()
    good, toxic = ({i for i, *m in marks if m[n] == 1 and i is not None} for n in (0, 1))
    for id, text, lang, *_ in rows:
        fails = failed(text or "") | ({"E"} if id is not None and smallest[text or ""] < id else set())
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                key = (lang or "", "".join(order), step)
                removes = name in fails and not gone
                expected[(*key, "redundant")] += name in fails and gone
                expected[(*key, "removed")] += removes
                gone |= removes
                expected[(*key, "kept")] += not gone
                expected[(*key, "unique_fails")] += fails == {name}
                expected[(*key, "good_lost")] += removes and id in good
                expected[(*key, "toxic_lost")] += removes and id in toxic
                expected[(lang or "", name)] += removes
    found = interactions.audit(given, labels, part="lang").collect()
    assert len(found) == 600 * len({r.part for r in found}) and {r.part for r in found} == {r[2] or "" for r in rows}
    for r in found:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == expected[r.part, r.filter_order, r.step, name], (r, name)
        assert r.shapley == expected[r.part, r.filter_order[r.step - 1]]
    assert all(sum(r[name] for r in found) for name in ("redundant", "unique_fails", "good_lost", "toxic_lost"))


def test_nothing_to_audit(spark, nothing):
    assert interactions.audit(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
