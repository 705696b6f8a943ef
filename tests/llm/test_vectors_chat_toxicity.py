"""Vector search and joins, chat formatting and the toxicity classifier."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from litlake.llm import chat, grid_join, topk, toxicity

BAD = [None, [], [0.0] * 6, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, [None] + [1.0] * 5]


def vectors() -> list[tuple]:
    """Random vectors around a few centres, exact copies and unusable ones."""
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 6))
    rows = [(i, (centres[i % 6] + 0.3 * random.normal(size=6)).tolist(), "x") for i in range(120)]
    rows += [(200 + i, v, None) for i, v in enumerate(BAD)]
    return rows + [(300, rows[3][1], "x"), (301, rows[3][1], "x"), (302, [1.0, 2.0], "x"), (303, [1.0, 2.0], "x")]


def usable(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_top_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 7)
    monkeypatch.setattr(topk, "FAN_IN", 3)
    given = spark.createDataFrame(vectors(), "vec_id long, embedding array<double>, shard string")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in vectors() if usable(v)}
    expected = set()
    for q in whole:
        if q % 50 == 0:
            others = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(others)[:5])}
    assert set(map(tuple, topk.top_products(given, F.col("vec_id") % 50 == 0).collect())) == expected
    assert topk.top_products(given.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("kind", ["double", "float"])
def test_near_duplicate_vectors(spark, monkeypatch, kind):
    monkeypatch.setattr(grid_join, "BLOCK_BYTES", 16 * 6 * 8)
    monkeypatch.setattr(grid_join, "PART_ROWS", 5)
    monkeypatch.setattr(grid_join, "FAN_OUT", 2)
    given = spark.createDataFrame(vectors(), f"vec_id long, embedding array<{kind}>, node string")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in vectors() if usable(v) and any(v)}
    links = {i: {j for j in unit if j != i and len(unit[j]) == len(unit[i]) and unit[i] @ unit[j] >= 0.9} for i in unit}
    root = {i: i for i, *_ in vectors()}
    for _ in root:
        root |= {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    expected = {(i, len(links.get(i, ())), root[i], root[i] == i) for i in root}
    assert set(map(tuple, grid_join.near_duplicate_vectors(given).collect())) == expected
    assert grid_join.near_duplicate_vectors(given.where("false")).count() == 0


def test_events_fold_into_final_messages(spark):
    log = [  # an invented conversation log
        (1, 1, 1, "message", "user", "Hi"), (1, 2, 2, "message", "assistant", None), (1, 2, 3, "delta", None, "Hel"),
        (1, 2, 4, "delta", None, "lo"), (1, 1, 5, "edit", None, "Hi there"), (1, 2, 6, "regenerate", None, None),
        (1, 2, 7, "delta", None, "Good "), (1, 2, 8, "delta", None, "day"), (None, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    messages = chat.final_messages(events).where("conv_id = 1").orderBy("position").select("role", "text").collect()
    assert list(map(tuple, messages)) == [("user", "Hi there"), ("assistant", "Good day")]


def test_formatting_can_be_read_back(spark):
    pick = random.Random(3)
    piece = lambda: "".join(pick.choices(["<", "|", "\\", "<|im_end|>", "<|im_start|>", "assistant", "\n", "é😀", "|>"], k=pick.randint(0, 8)))
    turns = [(c, t, pick.choice(["user", "assistant", "sys\ntem", "<|br|>"]), piece()) for c in range(40) for t in range(4)]  # made up
    turns += [(99, 0, None, None), (None, None, "assistant", "lost")]
    given = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rendered = chat.render(chat.final_messages(chat.turns_as_events(given)))
    read = rendered.select("conv_id", chat.read_turns(F.col("formatted")), chat.read_learnt(F.col("formatted"), F.col("loss_spans")))
    for conversation, found, learnt in read.collect():
        own = [(r or "", x or "") for c, _, r, x in turns if c == conversation]
        assert [(t.role, t.text) for t in found] == own
        assert learnt == "".join(x for r, x in own if r == "assistant")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    sizes = {r.conv_id: len(r.formatted) for r in rendered.collect()}
    for r in chat.formatted_digests(given).collect():
        own = [(role or "", x or "") for c, _, role, x in turns if c == r.conv_id]
        learnt = "".join(x for role, x in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{x}\n" for role, x in own)))
        assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len(learnt), digest(learnt), sizes[r.conv_id])
    assert chat.formatted_digests(given.where("false")).count() == 0


def test_toxicity_on_texts_never_seen(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choices("abcdefg", k=5))

    def text(toxic: int) -> str:
        words = [word() for _ in range(pick.randint(5, 80))]
        if toxic:
            words.insert(pick.randrange(len(words)), f"insult{pick.choice(['', 'ed', 'ing'])}!")  # stands in for a real one
        return " ".join(words)

    rows = [(i, text(i % 2), i % 2) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 1200").select("doc_id", "toxic"), table.select("doc_id", "text"))
    held_out = toxicity.score(table.where("doc_id >= 1200"), model).collect()
    assert np.mean([(r.score >= toxicity.TOXIC_SCORE) == r.toxic for r in held_out]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("!!! ...",), ("word " * 50_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    unlabelled = toxicity.fit(table.where("false").select("doc_id", "toxic"), table.select("doc_id", "text"))
    assert all(r.score < toxicity.TOXIC_SCORE for r in toxicity.score(odd, unlabelled).collect())


def test_toxicity_thresholds_count_all_labels_not_trained_on(spark):
    """Few clean documents are trained on, but all others weigh in the thresholds."""
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefg", k=5))
    # Made-up texts: the word "insult" stands in all toxic ones and in a tenth of the many clean ones.
    rows = [(i, int(i % 20 == 0), i % 20 == 0 or i % 10 == 1) for i in range(4000)]
    rows = [(i, " ".join([word(), "insult" if marked else word(), word()]), toxic) for i, toxic, marked in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "toxic"), table.select("doc_id", "text"), per_class=100)
    called = [r for r in toxicity.score(table, model).collect() if r.score >= toxicity.TOXIC_SCORE]
    # Marked texts are clean twice as often as toxic, so calling them toxic errs more than it finds.
    assert sum(not r.toxic for r in called) <= 200 / 2


def test_fitting_and_scoring_in_one_pass(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choices(["one", "two", "insult"], [5, 5, i % 2], k=20)) for i in range(600)]  # made up
    table = spark.createDataFrame([(i, t, i % 2, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, toxic int, place string, row int")
    model = toxicity.fit(table.select("doc_id", "toxic"), table.select("doc_id", "text"), per_class=100)
    expected = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    scored = toxicity.fit_and_score(table.select("doc_id", "toxic"), table, per_class=100)
    assert scored.columns == [*table.columns, "score"]
    assert {r.doc_id: r.score for r in scored.collect()} == expected and scored.where("place = 'own' and row = 1").count() == 600
    assert toxicity.fit_and_score(table.select("doc_id", "toxic"), table, ["doc_id"]).columns == ["doc_id", "score"]
