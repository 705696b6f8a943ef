"""Generic operators against brute-force Python on generated rows that
include NULLs, ties and repeated keys."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from litlake.operators.ranking import latest_per_group
from litlake.operators.sets import key_coverage, orphan_count, period_pair, rows_in_repeated_groups

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
small = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
values = st.one_of(st.none(), st.sampled_from([1.0, 2.5, 7.0]))


def null_low(v):
    return (0, 0) if v is None else (1, v)


@SETTINGS
@given(st.lists(st.tuples(keys, small, values, small), max_size=30))
def test_latest_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, safra int, meta double, nivel int")
    got = {r.k: (r.safra, r.meta, r.nivel) for r in latest_per_group(df, ["k"], ["safra", "meta", "nivel"]).collect()}
    groups = defaultdict(list)
    for k, safra, meta, nivel in rows:
        groups[k].append((safra, meta, nivel))
    expected = {k: max(v, key=lambda t: tuple(null_low(x) for x in t)) for k, v in groups.items()}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(keys, st.sampled_from([2023, 2024, 2025]), values), max_size=30))
def test_period_pair_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, ano int, v double")
    got = {r.k: (r.a, r.b) for r in period_pair(df, "k", "ano", "v", 2023, 2024, "a", "b").collect()}
    present = defaultdict(set)
    best = defaultdict(dict)
    for k, ano, v in rows:
        if k is None:
            continue
        present[k].add(ano)
        if v is not None:
            best[k][ano] = max(v, best[k].get(ano, v))
    expected = {k: (best[k].get(2023), best[k].get(2024)) for k, years in present.items() if {2023, 2024} <= years}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(keys, small), max_size=30))
def test_rows_in_repeated_groups_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a string, b int")
    got = rows_in_repeated_groups(df, ["a", "b"]).first().repetidas
    counts = Counter(r for r in rows if not (r[0] is None and r[1] is None))
    assert got == sum(n for n in counts.values() if n > 1)


@SETTINGS
@given(st.lists(keys, max_size=30), st.lists(keys, max_size=10))
def test_orphan_count_matches_brute_force(spark, child, parent):
    c = spark.createDataFrame([(k,) for k in child], "id string")
    p = spark.createDataFrame([(k,) for k in parent], "id string")
    known = {k for k in parent if k is not None}
    assert orphan_count(c, p, "id").first().observado == sum(1 for k in child if k is None or k not in known)


@SETTINGS
@given(st.lists(keys, max_size=20), st.lists(keys, max_size=20))
def test_key_coverage_matches_brute_force(spark, left, right):
    a = spark.createDataFrame([(k,) for k in left], "id string")
    b = spark.createDataFrame([(k,) for k in right], "id string")
    r = key_coverage(a, b, "id", 10).first()
    sa, sb = {k for k in left if k is not None}, {k for k in right if k is not None}
    assert (r.com_resultado, r.com_meta, r.so_resultado, r.so_meta, r.nenhum) == (
        len(sa), len(sb), len(sa - sb), len(sb - sa), 10 - len(sa | sb))
