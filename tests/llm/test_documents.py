"""Each operator on whole documents against a plain recomputation."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from litlake.llm import lines, mixing, packing, queries, repeats, simhash, tokens
from tests.llm.conftest import corpus

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
LOWER = str.maketrans({65 + i: 97 + i for i in range(26)})


def groups_of(nodes: dict, linked) -> dict:
    """The smallest key reachable from each node, by repeated passes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(nodes[a], nodes[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_token_counts_equal_the_library(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["aaaaaaa  b\n\n c", "x<|endoftext|>y", "12３ I'll don't", "😀😀 é z", "   ", "a\x1cb \x85 c", "end  "]
    given = documents.sparkSession.createDataFrame([(t,) for t in odd], "text string").unionByName(documents.select("text"))
    for text, n in tokens.count_tokens(given, path).select("text", "n_tokens").collect():
        assert n == len(library.encode(text or "", add_special_tokens=False).ids), text
    assert tokens.count_tokens(nothing, path).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    model = {"type": "BPE", "vocab": {}, "merges": []}
    split = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    tokens.check_supported({"model": model, "pre_tokenizer": split})
    for change in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": None}, {"pre_tokenizer": split | {"add_prefix_space": True}},
                   {"model": model | {"end_of_word_suffix": "</w>"}}, {"model": model | {"type": "Unigram"}}):
        with pytest.raises(ValueError):
            tokens.check_supported({"model": model, "pre_tokenizer": split} | change)


def test_columns_named_like_internal_ones_pass_through(documents):
    mine = ["_own", "_KEEP", "_dropped", "_id", "_hash", "_from", "_n"]
    given = documents.withColumns({c: F.lit(c) for c in mine})
    for change in (lines.drop_repeated_lines, simhash.keep_one_per_group, mixing.mixed_documents):
        found = change(given)
        assert found.select(mine).distinct().collect() == [tuple(mine)]
        assert found.count() == change(documents).count()
    again = repeats.remove_repeats(given.withColumns({"n_bytes": F.lit(-1), "kept": F.lit("x")}))
    assert len(set(again.columns)) == len(again.columns) and again.where("n_bytes < 0").count() == 0


def test_fingerprints_and_groups(documents, nothing):
    def fingerprint(text):
        words = WORDS((text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = {text: fingerprint(text) for _, text, *_ in corpus()}
    ids = defaultdict(lambda: 10**9)
    for id, text, *_ in corpus():
        ids[known[text]] = min(ids[known[text]], 10**9 if id is None else id)
    roots = groups_of({v: k for k, v in ids.items()}, lambda a, b: (a ^ b).bit_count() <= 4)
    found = simhash.near_duplicate_groups(documents).collect()
    assert len(found) == len(corpus())
    texts = {id: text for id, text, *_ in corpus()}
    for id, value, component in found:
        assert value % 2**64 == known[texts[id]]
        assert component == (None if id is None else roots[ids[known[texts[id]]]])
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({roots[i] for i in ids.values()})
    assert simhash.near_duplicate_groups(nothing).count() == simhash.keep_one_per_group(nothing).count() == 0


def test_large_buckets_are_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    values = [i * 0x0101010101 for i in range(40)] + [1 << i for i in range(50)] + [(1 << i) | 1 for i in range(50)]
    values = sorted({*values})
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "f long"), 4)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    expected = groups_of({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {v: found.get(v, v) for v in values} == expected


def test_repeated_lines(documents, nothing):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for id, text, *_ in corpus():
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if id is None else id)
    expected = Counter()
    for id, text, *_ in corpus():
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == id]
        expected[(id, None if text is None else "\n".join(kept), len(every), len(every) - len(kept))] += 1
    found = lines.drop_repeated_lines(documents)
    assert Counter(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect())) == expected
    assert sum(r[3] for r in expected) > 0
    assert lines.drop_repeated_lines(nothing).count() == 0


@pytest.mark.parametrize("many", [repeats.MANY, 3])
def test_repeated_strings(documents, nothing, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY", many)
    texts = [(text or "").encode() for _, text, *_ in corpus()]
    count = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    expected = Counter()
    for (id, *_), t in zip(corpus(), texts):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - 399):
            if count[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        expected[(id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())] += 1
    found = repeats.remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], hashlib.sha256(bytes(r[4])).hexdigest()) for r in found) == expected
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("many", [repeats.MANY, 3])
def test_passages_more_common_than_a_batch_is_long(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY", many)
    pick = random.Random(4)
    letters = lambda n: "".join(pick.choices("abcdefgh", k=n))
    passage = letters(450)
    # Made-up texts; the capitals end the passage at the same place in each.
    rows = [(letters(400) + edge + passage + edge + letters(400),) for edge in "ABCDEFGHIJKLMNOPQRST"]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 4)
    try:
        found = repeats.remove_repeats(spark.createDataFrame(rows, "text string")).select("n_removed", "n_spans").collect()
    finally:
        spark.conf.set(batch, before)
    assert found == [(450, 1)] * len(rows)


def test_strings_around_a_common_passage_are_dealt_out(spark):
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choices("abcdefgh", k=n))
    passage = letters(250)
    rows = [(i, i, letters(400) + passage + letters(400)) for i in range(40)]
    texts = spark.createDataFrame(rows, "t1 long, t2 long, text string")
    contested = repeats.parse(texts, 400).withColumns({"once": F.lit(True), "many": F.lit(True)})
    bands = repeats.string_bands(texts, contested, 400).cache()
    largest = lambda columns: bands.groupBy(columns).count().agg(F.max("count")).first()[0]
    assert largest(["trigger"]) > 40
    assert largest(repeats.GROUP) == 1


def test_mix_meets_targets(documents, nothing):
    found = mixing.mix(documents, weights=(5, 2, 1), block=16).collect()
    assert len(found) == len(corpus())
    size, taken = Counter(), Counter()
    for row in found:
        assert 0 <= row.taken <= 3 * row["size"]
        size[row.source_size, row.target] += row["size"]
        taken[row.source_size, row.target] += row.taken
    for (source_size, target), words in size.items():
        assert words == source_size and target <= 3 * source_size + 1e-6
        assert abs(taken[source_size, target] - target) <= max(32, 0.02 * target)
    assert abs(sum(t for _, t in size) - sum(size.values())) < 1e-3
    assert sorted(map(str, mixing.mix(documents, weights=(5, 2, 1), block=16).collect())) == sorted(map(str, found))
    assert mixing.mix(nothing).count() == 0


def test_mix_shares_five_to_two_to_one(spark):
    rows = [(i, "word " * 50, s) for i, s in enumerate(["a"] * 100 + ["b"] * 100 + ["c"] * 100 + [None] * 100)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), block=16)
    targets = {r.doc_id // 100: r.target for r in mixed.collect()}
    # The sources weigh 5, 2, 1 and 5 again, and share all 20,000 words.
    assert [round(targets[i] * 13 / 20_000, 6) for i in range(4)] == [5, 2, 1, 5]


def test_slots_of_a_mix_are_made_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SEGMENT", 100)
    sources = spark.createDataFrame([(0, 4000, 6000, 0, 9000), (1, 3000, 3000, 6000, 9000)], "number int, blocks long, slots long, first long, all_slots long")
    slots = mixing.mix_slots(sources, 64, 1).withColumn("task", F.spark_partition_id())
    per_task = [r["count"] for r in slots.groupBy("task").count().collect()]
    assert sum(per_task) == slots.select("shard", "place").distinct().count() == 9000
    assert len(per_task) > 4 and max(per_task) < 4000


def test_mixed_documents_hold_the_taken_words(documents, nothing):
    planned = sum(r.taken for r in mixing.mix(documents, block=16).collect())
    mixed = mixing.mixed_documents(documents, block=16)
    assert mixed.columns == documents.columns
    texts = defaultdict(str)
    for id, text, *_ in corpus():
        texts[id] = text or ""
    rows = mixed.collect()
    assert sum(len(WORDS(r.text)) for r in rows) == planned
    assert all(r.text in texts[r.doc_id] for r in rows)
    assert mixing.mixed_documents(nothing).count() == 0


def test_packing_places_every_word_once(documents, nothing):
    rows = packing.pack(documents, lengths=(8, 64, 256), load=5000).collect()
    words = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        words[r.doc_id] += WORDS(r.piece)
        assert len(WORDS(r.piece)) == r.n_words
    expected = defaultdict(list)
    for id, text, *_ in corpus():
        expected[id] += WORDS(text or "")
    assert {k: sorted(v) for k, v in words.items()} == {k: sorted(v) for k, v in expected.items()}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for own in sequences.values():
        used = 0
        for r in sorted(own, key=lambda r: (r.offset, r.n_words)):
            assert r.offset == used
            used += r.n_words
        assert own[0].length == min(n for n in (8, 64, 256) if n >= used)
    assert packing.pack(nothing).count() == 0


@pytest.mark.parametrize("load", [3, 5000])
def test_packing_texts_without_words(spark, load):
    rows = [(1, "a b c"), (2, ""), (3, None), (4, " \n")]
    for given in (rows, rows[1:]):
        found = packing.pack(spark.createDataFrame(given, "doc_id long, text string").coalesce(1), load=load).collect()
        assert [(r.doc_id, r.piece, r.n_words) for r in found] == [(i, t or "", len((t or "").split())) for i, t in given]
        assert all(r.length == packing.LENGTHS[0] for r in found)


def test_pieces_go_where_they_fit_best_and_cost_least():
    place, lengths = packing.best_fit([100, 90, 38, 20, 0], (64, 128))
    # 38 words fit beside 90 only, and 20 leave the least room beside 100.
    assert place[:4] == [place[0], place[1], place[1], place[0]] and place[0] != place[1] and lengths == [128, 128]
    # A single short piece pays for no more length than it needs, many fill the longest.
    assert packing.best_length(5, [], (8, 64, 128)) == 8
    assert packing.best_length(60, [4] * 17, (64, 128)) == 128


def test_packed_pieces_joined_are_the_unchanged_text(documents):
    pieces = defaultdict(dict)
    for r in packing.pack(documents, lengths=(8, 64), load=5000).collect():
        pieces[r.doc_id][r.start] = r.piece
    texts = {id: text or "" for id, text, *_ in corpus()}
    assert {id: "".join(own[start] for start in sorted(own)) for id, own in pieces.items()} == texts


def test_packed_sequences_hold_the_text(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.packed_sequences(spark, str(tmp_path))
    assert found.columns == packing.pack(documents).columns
    assert found.where("piece = 'no id here'").count() == 1
