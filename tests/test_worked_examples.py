"""Small inputs whose reports were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from litlake import jobs, schemas

SP1, SP2, PR1 = "3500001", "3500002", "4100001"


def dates(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def result(ano, id, rede, taxa, media=700.0, nivel=None):
    return {"ano": ano, "id_municipio": id, "serie": "2", "rede": rede, "taxa_alfabetizacao": taxa,
            "media_portugues": media, "proporcao_aluno_nivel_0": nivel}


def student(n, ano, id, rede, literate, score, weight, present="1"):
    return {"ano": ano, "id_municipio": id, "id_escola": "e1", "id_aluno": f"s{n}", "caderno": "1", "serie": "2", "rede": rede,
            "presenca": present, "preenchimento_caderno": present, "alfabetizado": literate, "proficiencia": score,
            "peso_aluno": weight}


def event(id, published, ano, municipality, field, value, kind="retificacao"):
    return {"id_evento": id, "publicado_em": dates(published), "recebido_em": dates(published), "fonte": "orgao_federal",
            "tipo": kind, "tabela": "municipios", "ano": ano, "id_municipio": municipality, "rede": "3", "serie": "2",
            "campo": field, "valor": value}


RATE, MEAN = "taxa_alfabetizacao", "media_portugues"
TABLES = {
    "municipios": [
        result(2023, SP1, "3", 40.0), result(2024, SP1, "3", 50.0, nivel=1.0), result(2024, SP1, "3", 60.0, nivel=float("nan")),
        result(2023, SP2, "3", 50.0), result(2024, SP2, "3", 45.0), result(2024, SP2, "5", 47.0), result(2024, PR1, "3", None),
    ],
    "alfabetizacao": [
        {"ano": 2024, "sigla_uf": "SP", "serie": "2", "rede": "5", RATE: 61.0, "proporcao_aluno_nivel_3": 5.0},
        {"ano": 2023, "sigla_uf": "SP", "serie": "2", "rede": "5", RATE: 58.0},
        {"ano": 2024, "sigla_uf": "PR", "serie": "2", "rede": "5", RATE: 70.0},
        {"ano": 2024, "sigla_uf": "AC", "serie": "2", "rede": "5", RATE: 30.0},
    ],
    "alunos": [
        student(1, 2024, SP1, "3", "1", 800.0, 3.0), student(2, 2024, SP1, "3", "0", 700.0, 1.0),
        student(3, 2024, SP1, "3", "0", None, 9.0, present="0"), student(4, 2024, SP1, "2", "1", 743.0, 4.0),
        student(5, 2024, SP2, "3", "0", 693.0, None),
    ],
    "metas_municipios": [
        {"ano": 2023, "id_municipio": SP1, "rede": "Municipal", "meta_alfabetizacao_2024": 55.0, "meta_alfabetizacao_2025": 60.0},
        {"ano": 2024, "id_municipio": SP1, "rede": "Municipal", "meta_alfabetizacao_2024": 54.0, "meta_alfabetizacao_2025": 60.0},
        {"ano": 2024, "id_municipio": SP2, "rede": "Municipal", "meta_alfabetizacao_2025": 70.0},
    ],
    "metas_uf": [
        {"ano": 2024, "sigla_uf": "SP", "rede": "Pública", "meta_alfabetizacao_2024": 60.0},
        {"ano": 2024, "sigla_uf": "PR", "rede": "Pública", "meta_alfabetizacao_2025": 60.0},
        {"ano": 2024, "sigla_uf": "RR", "rede": "Pública", "meta_alfabetizacao_2024": 60.0},
    ],
    "metas_brasil": [{"ano": 2024, "rede": "Pública", RATE: 59.0, "meta_alfabetizacao_2024": 60.0}],
    "dicionario": [
        {"id_tabela": "alunos", "nome_coluna": "presenca", "chave": "1", "valor": "Sim"},
        {"id_tabela": "alunos", "nome_coluna": "presenca", "chave": "0", "valor": "Não"},
    ],
    "retificacoes": [
        event(1, 2, 2023, SP1, RATE, 41.0), event(2, 3, 2023, SP1, RATE, 42.0), event(3, 3, 2023, SP1, RATE, 43.0),
        event(3, 3, 2023, SP1, RATE, 43.0), event(4, 1, 2023, SP1, RATE, 99.0),  # a redelivery and an older correction
        event(5, 1, 2024, SP1, MEAN, 650.0), event(6, 2, 2024, SP1, MEAN, None, "remocao"),
        event(7, 1, 2024, "3599999", RATE, 1.0), event(8, 1, 2023, SP2, "coluna_sem_nome", 1.0),
    ],
}

EXPECTED = {
    "school_rates": [(2024, SP1, "e1", 4, 3, 87.5, 2243 / 3), (2024, SP2, "e1", 1, 1, None, 693.0)],
    "microdata_vs_published": [
        (2024, SP1, "2", 1, 1, 100.0, None, None), (2024, SP1, "3", 3, 2, 75.0, 55.0, 20.0), (2024, SP2, "3", 1, 1, None, 45.0, None)],
    "microdata_vs_published_state": [
        (2024, "SP", "2", 1, 1, 100.0, None, None), (2024, "SP", "3", 4, 3, 75.0, None, None), (2024, "SP", "5", 5, 4, 87.5, 61.0, 26.5)],
    "target_vs_result_state": [
        (2024, "SP", "Sudeste", 61.0, 60.0, 1.0, True, "comparavel"), (2023, "SP", "Sudeste", 58.0, None, None, None, "ano_base"),
        (2024, "PR", "Sul", 70.0, None, None, None, "meta_nao_publicada"), (2024, "AC", "Norte", 30.0, None, None, None, "uf_sem_meta")],
    "indicator_with_coverage": [
        (2023, SP1, "SP", "Sudeste", "3", 40.0, 700.0, False, False), (2024, SP1, "SP", "Sudeste", "3", 50.0, 700.0, True, True),
        (2024, SP1, "SP", "Sudeste", "3", 60.0, 700.0, False, True), (2023, SP2, "SP", "Sudeste", "3", 50.0, 700.0, False, False),
        (2024, SP2, "SP", "Sudeste", "3", 45.0, 700.0, False, False), (2024, SP2, "SP", "Sudeste", "5", 47.0, 700.0, False, False),
        (2024, PR1, "PR", "Sul", "3", None, 700.0, False, False)],
    "profile_vintage_drift": [("metas_municipios", SP1, "Municipal", 2024, 2, 54.0, 55.0)],
    "balanced_panel": [(SP1, "SP", "Sudeste", 40.0, 55.0, 15.0), (SP2, "SP", "Sudeste", 50.0, 45.0, -5.0)],
    "stalled_municipalities": [("SP", 2, 1, 50.0)],
    "dispersion_by_state": [("SP", 2023, 2, 45.0, 50**0.5, 40.0, 50.0), ("SP", 2024, 3, 155 / 3, (175 / 3) ** 0.5, 45.0, 60.0)],
    "attainment_by_region": [("Sudeste", 2, 1, 50.0, 55.0, 1.0)],
    "attainment_by_state": [("SP", "Sudeste", 2, 1, 50.0)],
    "near_cutoff_by_municipality": [(SP1, 3, 1, 100 / 3, 1.0), (SP2, 1, 1, 100.0, 0.0)],
    "band_distribution": None,
    "status_composition": [("ano_base", 2, 2), ("comparavel", 2, 1), ("meta_nao_publicada", 1, 1), ("municipio_sem_meta", 1, 1)],
    "quarantine_summary": [
        ("municipio consta na tabela, meta do ano e nula", 1, 1, 1), ("municipio ausente da tabela de metas", 1, 1, 1)],
    "ml_features": [
        (SP1, 2023, "SP", "Sudeste", 40.0, 700.0, None, None, 0, 0, None, None),
        (SP1, 2024, "SP", "Sudeste", 55.0, 700.0, 40.0, 54.0, 3, 2, 75.0, 50.0),
        (SP2, 2023, "SP", "Sudeste", 50.0, 700.0, None, None, 0, 0, None, None),
        (SP2, 2024, "SP", "Sudeste", 45.0, 700.0, 50.0, None, 1, 1, None, 100.0),
        (PR1, 2024, "PR", "Sul", None, 700.0, None, None, 0, 0, None, None)],
    "target_vs_result_national": [(2024, 59.0, 60.0, -1.0, False, "comparavel", 87.5)],
    "student_transitions": [
        ("sem_registro", "alfabetizado", 2), ("sem_registro", "nao_alfabetizado", 2), ("sem_registro", "nao_avaliado", 1)],
    "reidentification_risk": [(2024, SP1, 1, 4, 0, 4), (2024, SP2, 1, 1, 1, 1)],
    "rule_coverage": [("Q6", "alerta", 3, 2, False)],
    "profile_absent_labels": [(1, 1)],
    "profile_presence_crosstab": [(2023, 2, 0), (2024, 3, 2)],
    "profile_dictionary": [("alunos", "presenca", 2, "0=Não; 1=Sim")],
    "key_difference": [("RR",)],
    "expect_not_null": [(t, c, 0, True) for t, c in (
        ("municipios", "id_municipio"), ("municipios", "ano"), ("metas_municipios", "id_municipio"),
        ("alunos", "id_municipio"), ("alunos", "id_aluno"))],
}
EXPECTED = {name: rows for name, rows in EXPECTED.items() if rows is not None}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    for name, rows in TABLES.items():
        fields = schemas.BRONZE[name].fieldNames()
        frame = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.BRONZE[name])
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def same(found, expected) -> bool:
    return len(found) == len(expected) and all(
        a == b or (isinstance(a, float) and isinstance(b, float) and a == pytest.approx(b)) for a, b in zip(found, expected))


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    found = sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=str)
    expected = sorted(EXPECTED[name], key=str)
    assert len(found) == len(expected), found
    for a, b in zip(found, expected):
        assert same(a, b), f"{a} is not {b}"


def test_corrections_merge(spark, root):
    """The newest correction wins and ties go to the larger event; a removal
    empties the value in every repeated row; unmatched events change nothing."""
    found = jobs.corrections_merge(spark, root).select("ano", "id_municipio", "rede", RATE, MEAN).collect()
    expected = [(r["ano"], r["id_municipio"], r["rede"], r[RATE], r[MEAN]) for r in TABLES["municipios"]]
    expected[0] = (2023, SP1, "3", 43.0, 700.0)
    expected[1], expected[2] = (2024, SP1, "3", 50.0, None), (2024, SP1, "3", 60.0, None)
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_published_value_history(spark, root):
    """Versions follow each other without gaps; the last is what the merge gives."""
    history = jobs.published_value_history(spark, root).where("id_municipio = '3500001' AND campo IN ('taxa_alfabetizacao', 'media_portugues')")
    found = history.orderBy("campo", "ano", "versao").selectExpr(
        "campo", "ano", "versao", "valor", "day(valido_de)", "day(valido_ate)", "id_evento").collect()
    assert list(map(tuple, found)) == [
        (MEAN, 2023, 0, 700.0, None, None, None),
        (MEAN, 2024, 0, 700.0, None, 1, None), (MEAN, 2024, 1, 650.0, 1, 2, 5), (MEAN, 2024, 2, None, 2, None, 6),
        (RATE, 2023, 0, 40.0, None, 1, None), (RATE, 2023, 1, 99.0, 1, 2, 4), (RATE, 2023, 2, 41.0, 2, 3, 1),
        (RATE, 2023, 3, 43.0, 3, None, 3),
        (RATE, 2024, 0, 60.0, None, None, None),
    ]


def test_quality_scorecard(spark, root):
    card = {(r.regra, r.tabela, r.medida): tuple(r)[3:] for r in jobs.quality_scorecard(spark, root).collect()}
    assert len(card) == 27
    assert card["expect_unique", "municipios", "id_municipio,ano,serie,rede"] == ("alerta", 0, 2, 7, False)
    assert card["expect_not_null", "alunos", "id_aluno"] == ("alerta", 0, 0, 5, True)
    assert card["Q3", "fato_indicador_municipio", "observado"] == ("bloqueante", 0, 1, 7, False)
    assert card["Q5", "alunos", "observado"] == ("bloqueante", 0, 0, 4, True)
    assert card["Q6", "fato_indicador_municipio", "municipios"] == ("alerta", 5550, 3, 7, False)
    assert card["Q6", "fato_indicador_municipio", "anos"] == ("alerta", 2, 2, 7, False)
    assert card["Q8", "fato_indicador_municipio", "silver"] == ("bloqueante", 7, 7, 7, True)
