"""Approximate aggregates against exact answers, and held-out accuracy of
the models."""

from __future__ import annotations

from tests.conftest import folder as folder_path

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from litlake import jobs
from litlake.plans import groups


def test_quartiles_within_rank_and_value_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.ano, r.sigla_uf): r for r in jobs.score_quantiles_by_state(spark, root).collect()}
    students = jobs.fact_student(spark, root).where(F.col("aluno_valido") & F.col("proficiencia").isNotNull())
    scores = defaultdict(list)
    for r in students.select("ano", "sigla_uf", "proficiencia").collect():
        scores[(r.ano, r.sigla_uf)].append(r.proficiencia)
    assert set(got) == set(scores)
    for key, values in scores.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.alunos == n
        assert row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact_rank = max(1, math.ceil(q * n))
            exact = values[exact_rank - 1]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{key} q={q}: {v} is not a score of the group"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
            assert abs(v - exact) <= 0.01 * abs(exact)


def test_distinct_students_within_five_percent(spark, data_dir):
    root = folder_path(data_dir, "odd")
    got = jobs.approx_distinct_students(spark, root)
    exact = jobs.fact_student(spark, root).groupBy("ano", "sigla_uf").agg(
        F.count("*").alias("n"), F.count_distinct("id_aluno").alias("d"))
    rows = got.join(exact, got.ano.eqNullSafe(exact.ano) & got.sigla_uf.eqNullSafe(exact.sigla_uf)).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.linhas == r.n
        assert r.alunos_distintos <= r.linhas
        assert abs(r.alunos_distintos - r.d) <= 0.05 * r.d


def test_rate_prediction_beats_persistence(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    predictions = jobs.predict_municipal_rate(spark, root).collect()
    previous = {r.id_municipio: r.taxa_2023 for r in jobs.balanced_panel(spark, root).collect()}
    assert predictions and all(r.id_municipio[-1] in "01" for r in predictions)
    assert all(0.0 <= r.previsao <= 100.0 for r in predictions)
    rmse = math.sqrt(sum((r.previsao - r.taxa_2024) ** 2 for r in predictions) / len(predictions))
    baseline = math.sqrt(sum((previous[r.id_municipio] - r.taxa_2024) ** 2 for r in predictions) / len(predictions))
    assert rmse < baseline


def test_miss_risk_ranks_held_out_municipalities(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = jobs.target_risk(spark, root).collect()
    assert scored and all(r.id_municipio[-1] in "01" for r in scored)
    assert all(0.0 <= r.risco <= 1.0 for r in scored)
    assert len({r.id_municipio for r in scored}) == len(scored)
    missed = [r.risco for r in scored if r.atingiu_meta is False]
    met = [r.risco for r in scored if r.atingiu_meta is True]
    auc = sum((a > b) + 0.5 * (a == b) for a in missed for b in met) / (len(missed) * len(met))
    assert auc >= 0.65


def test_groups_are_compact_and_the_same_at_any_partitioning(spark, data_dir):
    features = jobs.ml_features(spark, f"{data_dir}/sf0.1").checkpoint()
    found = groups.vulnerability_groups(features).collect()
    again = groups.vulnerability_groups(features.repartition(13, "sigla_uf")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, again), key=repr)
    assert len(found) == features.where("ano = 2024").count()
    profile = np.array([[r.taxa, r.taxa_anterior, r.pct_proximo_abaixo] for r in found if r.grupo], dtype=float)
    assert len(profile) == sum(None not in tuple(r)[2:5] for r in found) >= 200
    own = np.array([r.grupo for r in found if r.grupo])
    scaled = (profile - profile.mean(axis=0)) / profile.std(axis=0)
    means = np.array([scaled[own == g].mean(axis=0) for g in range(1, 6)])
    away = ((scaled[:, None] - means) ** 2).sum(axis=2)
    assert (away.argmin(axis=1) + 1 == own).mean() >= 0.98
    assert away[np.arange(len(own)), own - 1].sum() <= 0.25 * (scaled**2).sum()
    assert (np.diff([profile[own == g, 0].mean() for g in range(1, 6)]) > 0).all()
    few = features.where("ano = 2024").limit(2)
    assert groups.vulnerability_groups(few).count() == 2 and groups.vulnerability_groups(few.where("false")).count() == 0


def test_priority_follows_risk_and_size(spark, data_dir):
    rows = jobs.intervention_priority(spark, f"{data_dir}/sf0.1").collect()
    scored = [r for r in rows if r.risco is not None]
    assert {r.id_municipio for r in scored} == {r.id_municipio for r in rows if None not in (r.taxa_2024, r.meta_2025)}
    assert all(0 <= r.risco <= 1 and r.prioridade == r.risco * r.alunos for r in scored)
    ranked = sorted(scored, key=lambda r: (-r.prioridade, r.id_municipio))
    assert [r.posicao for r in ranked] == list(range(1, len(scored) + 1))
    missed = [r.risco for r in scored if r.taxa_2024 < r.meta_2025]
    met = [r.risco for r in scored if r.taxa_2024 >= r.meta_2025]
    assert sum((a > b) + 0.5 * (a == b) for a in missed for b in met) / (len(missed) * len(met)) >= 0.75
