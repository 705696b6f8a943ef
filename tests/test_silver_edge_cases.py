"""Hand-written rows with literal expected values for the Silver builders."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from litlake import schemas
from litlake.operators.schema import enforce_schema
from litlake.plans import silver

LEVEL_SPEC = ", ".join(f"{c} double" for c in schemas.LEVELS)
RESULTS_SPEC = f"ano bigint, id_municipio string, serie string, rede string, taxa_alfabetizacao double, media_portugues double, {LEVEL_SPEC}"
TARGET_SPEC = ("ano bigint, id_municipio string, rede string, taxa_alfabetizacao double, "
               + ", ".join(f"meta_alfabetizacao_{y} double" for y in schemas.TARGET_YEARS)
               + ", nivel_alfabetizacao string, percentual_participacao double")
UF_TARGET_SPEC = ("ano bigint, sigla_uf string, rede string, taxa_alfabetizacao double, "
                  + ", ".join(f"meta_alfabetizacao_{y} double" for y in schemas.TARGET_YEARS)
                  + ", percentual_participacao double")
BR_TARGET_SPEC = ("ano bigint, rede string, taxa_alfabetizacao double, "
                  + ", ".join(f"meta_alfabetizacao_{y} double" for y in schemas.TARGET_YEARS)
                  + ", percentual_participacao double")


def results(spark, rows):
    """rows: (ano, id, rede, rate, level0_or_None)."""
    full = [(a, i, "2", r, t, 700.0, lvl, *([None] * 8)) for a, i, r, t, lvl in rows]
    return spark.createDataFrame(full, RESULTS_SPEC)


def targets(spark, rows):
    """rows: (vintage, id, rede text, {year: value}, level text)."""
    full = []
    for safra, mid, rede, values, level in rows:
        full.append((safra, mid, rede, 50.0, *[values.get(y) for y in schemas.TARGET_YEARS], level, 90.0))
    return spark.createDataFrame(full, TARGET_SPEC)


def empty(spark, spec):
    return spark.createDataFrame([], spec)


def resolved(spark, municipal):
    history = silver.target_history(municipal, empty(spark, UF_TARGET_SPEC), empty(spark, BR_TARGET_SPEC))
    return silver.fact_target(history)


def test_decode_network_keeps_unknown_code(spark):
    out = silver.fact_indicator_municipality(results(spark, [(2024, "3550308", "9", 50.0, 1.0)])).first()
    assert (out.rede_codigo, out.rede_nome) == ("9", None)


def test_encode_network_is_exact_text(spark):
    rows = [(2024, "1", name, {2024: 1.0}, "1") for name in ["Pública", "Publica", "Pública com Federal",
                                                              "municipal", "Municipal ", "Pública"]]
    history = silver.target_history(targets(spark, rows), empty(spark, UF_TARGET_SPEC), empty(spark, BR_TARGET_SPEC))
    codes = [r.rede_codigo for r in history.where(F.col("ano_meta") == 2024).collect()]
    assert sorted(codes, key=str) == sorted(["5", None, None, None, None, None], key=str)


def test_territory_from_id(spark):
    df = silver.fact_indicator_municipality(results(spark, [
        (2024, "3550308", "3", 1.0, None), (2024, "9900001", "3", 1.0, None), (2024, "123456", "3", 1.0, None)]))
    got = {r.id_municipio: (r.codigo_uf, r.sigla_uf, r.regiao) for r in df.collect()}
    assert got["3550308"] == ("35", "SP", "Sudeste")
    assert got["9900001"] == ("99", None, None)
    assert got["123456"] == ("12", "AC", "Norte")


def test_level_flag_never_null(spark):
    df = silver.fact_indicator_municipality(results(spark, [(2023, "1", "3", 1.0, None), (2024, "2", "3", 1.0, 0.0),
                                                            (2024, "3", "3", 1.0, float("nan"))]))
    got = {r.id_municipio: (r.tem_distribuicao_nivel, r.proporcao_aluno_nivel_0) for r in df.collect()}
    assert got["1"] == (False, None)
    assert got["2"] == (True, 0.0)
    # NaN is conformed to NULL, and the flag tells of the conformed levels.
    assert got["3"] == (False, None)
    no_levels = silver.fact_indicator_municipality(
        spark.createDataFrame([(2024, "1", "2", "3", 1.0, 1.0)], "ano bigint, id_municipio string, serie string, rede string, taxa_alfabetizacao double, media_portugues double"))
    assert no_levels.first().tem_distribuicao_nivel is False


def test_nan_rate_becomes_null(spark):
    out = silver.fact_indicator_municipality(results(spark, [(2024, "1", "3", float("nan"), None)])).first()
    assert out.taxa_alfabetizacao is None


def test_enforce_schema_drops_extra_and_adds_typed_null(spark):
    df = spark.createDataFrame([("a", 1, "x")], "rede_codigo string, extra int, rede_nome string")
    out = enforce_schema(df, schemas.SILVER["dim_rede"])
    assert out.columns == ["rede_codigo", "rede_nome", "rede_descricao"]
    assert dict(out.dtypes)["rede_descricao"] == "string"
    assert out.first().rede_descricao is None


def test_validity_flags_are_three_valued(spark):
    spec = ("ano bigint, id_municipio string, id_escola string, id_aluno string, caderno string, serie string, "
            "rede string, presenca string, preenchimento_caderno string, alfabetizado string, proficiencia double, "
            "peso_aluno double")
    rows = [
        (2024, "1", "e", "a", "1", "2", "3", None, "1", "0", None, 1.0),
        (2024, "1", "e", "b", "1", "2", "3", None, "0", "0", None, 1.0),
        (2024, "1", "e", "c", "1", "2", "3", "1", "1", "1", 800.0, 1.0),
        (2024, "1", "e", "d", "1", "2", "3", "x", "1", None, 600.0, float("nan")),
    ]
    got = {r.id_aluno: r for r in silver.fact_student(spark.createDataFrame(rows, spec)).collect()}
    assert got["a"].aluno_valido is None
    assert got["b"].aluno_valido is False
    assert got["c"].aluno_valido is True and got["c"].alfabetizado is True
    assert got["d"].presente is False and got["d"].alfabetizado is None and got["d"].peso_aluno is None


def test_proximity_bands(spark):
    scores = [692.75, 693.0, 742.75, 743.0, 792.75, 793.0, None]
    df = spark.createDataFrame([(s,) for s in scores], "proficiencia double")
    d = F.col("proficiencia") - 743
    got = [r[0] for r in df.select(silver.proximity_band(d)).collect()]
    assert got == ["muito_abaixo", "proximo_abaixo", "proximo_abaixo", "proximo_acima", "proximo_acima",
                   "muito_acima", "nao_avaliado"]


def test_unpivot_keeps_null_targets(spark):
    values = {2024: 1.0, 2025: None, 2026: 3.0, 2027: None, 2028: 5.0, 2029: 6.0, 2030: 7.0}
    history = silver.target_history(targets(spark, [(2023, "1", "Municipal", values, "3.0")]),
                                    empty(spark, UF_TARGET_SPEC), empty(spark, BR_TARGET_SPEC))
    rows = history.collect()
    assert len(rows) == 7
    assert {r.ano_meta: r.meta_alfabetizacao for r in rows} == values
    assert {r.nivel_alfabetizacao for r in rows} == {3}


def test_level_text_integer_part(spark):
    rows = [(2023, str(i), "Municipal", {2024: 1.0}, lvl) for i, lvl in enumerate(["3.0", "nao informado", None, "4"])]
    history = silver.target_history(targets(spark, rows), empty(spark, UF_TARGET_SPEC), empty(spark, BR_TARGET_SPEC))
    got = {r.id_municipio: r.nivel_alfabetizacao for r in history.where(F.col("ano_meta") == 2024).collect()}
    assert got == {"0": 3, "1": None, "2": None, "3": 4}


def test_latest_vintage_wins_even_when_null(spark):
    ft = resolved(spark, targets(spark, [
        (2024, "1", "Municipal", {2024: 59.9}, "1"), (2025, "1", "Municipal", {2024: 60.0}, "1"),
        (2023, "2", "Municipal", {2024: 70.0}, "1"), (2024, "2", "Municipal", {2024: None}, "1"),
    ]))
    got = {r.id_municipio: (r.safra, r.meta_alfabetizacao) for r in ft.where(F.col("ano_meta") == 2024).collect()}
    assert got == {"1": (2025, 60.0), "2": (2024, None)}


def test_latest_vintage_ties_prefer_greatest_target(spark):
    ft = resolved(spark, targets(spark, [
        (2024, "1", "Municipal", {2024: 50.0}, "1"), (2024, "1", "Municipal", {2024: None}, "1"),
        (2024, "1", "Municipal", {2024: 55.0}, "1"),
    ]))
    assert ft.where(F.col("ano_meta") == 2024).first().meta_alfabetizacao == 55.0


def test_latest_vintage_is_order_independent(spark):
    rows = [(2023 + i % 3, str(i % 5), "Municipal", {2024: float(i)}, str(i % 4)) for i in range(40)]
    a = resolved(spark, targets(spark, rows)).collect()
    b = resolved(spark, targets(spark, list(reversed(rows))).repartition(7)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    again = silver.fact_target(resolved(spark, targets(spark, rows))).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, a), key=str)


def comparison(spark, result_rows, target_rows):
    indicator = silver.fact_indicator_municipality(results(spark, result_rows))
    return silver.target_vs_result(indicator, resolved(spark, targets(spark, target_rows)))


def test_status_and_attainment(spark):
    tvr = comparison(spark, [
        (2023, "1", "3", 40.0, None),   # base year, no targets at all
        (2024, "1", "3", 40.0, None),   # no target rows: municipio_sem_meta
        (2024, "2", "3", 60.0, None),   # target 60: attained with gap 0
        (2024, "3", "3", 59.99, None),  # just below
        (2024, "4", "3", None, None),   # NULL rate: comparable, NULL attainment
        (2024, "5", "3", 60.0, None),   # target NULL in newest vintage
        (2031, "2", "3", 60.0, None),   # year with no target column
        (2024, "2", "5", 60.0, None),   # another network: not compared
    ], [
        (2023, "2", "Municipal", {2024: 60.0}, "1"), (2023, "3", "Municipal", {2024: 60.0}, "1"),
        (2023, "4", "Municipal", {2024: 60.0}, "1"),
        (2023, "5", "Municipal", {2024: 70.0}, "1"), (2024, "5", "Municipal", {2024: None}, "1"),
    ])
    got = {(r.ano, r.id_municipio): (r.situacao_meta, r.atingiu_meta, r.distancia_meta) for r in tvr.collect()}
    assert len(got) == 7
    assert got[(2023, "1")] == ("ano_base", None, None)
    assert got[(2024, "1")] == ("municipio_sem_meta", None, None)
    assert got[(2024, "2")] == ("comparavel", True, 0.0)
    assert got[(2024, "3")][0:2] == ("comparavel", False)
    assert got[(2024, "4")] == ("comparavel", None, None)
    assert got[(2024, "5")] == ("meta_nao_publicada", None, None)
    assert got[(2031, "2")] == ("meta_nao_publicada", None, None)


def test_quarantine_excludes_base_year(spark):
    tvr = comparison(spark, [(2023, "1", "3", 40.0, None), (2024, "1", "3", 40.0, None)], [])
    q = silver.quarantine_rows(tvr).collect()
    assert [(r.ano, r.situacao_meta, r.motivo_quarentena, r.origem) for r in q] == [
        (2024, "municipio_sem_meta", "municipio ausente da tabela de metas", "meta_vs_resultado")]
    assert silver.quarantine_rows(comparison(spark, [(2023, "1", "3", 40.0, None)], [])).count() == 0


def test_repeated_results_are_kept(spark):
    rows = [(2024, "2", "3", 60.0, None)] * 3
    tvr = comparison(spark, rows, [(2023, "2", "Municipal", {2024: 50.0}, "1")])
    assert tvr.count() == 3


def test_projection_builders_do_not_shuffle(spark):
    df = silver.fact_student(spark.createDataFrame([], schemas.BRONZE["alunos"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    df = silver.fact_indicator_municipality(results(spark, [(2024, "1", "3", 1.0, None)]))
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_plans(spark, data_dir):
    from litlake import jobs
    root = f"{data_dir}/sf0.001"
    for job in (jobs.target_vs_result, jobs.attainment_by_region, jobs.school_rates, jobs.corrections_merge):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rounding_halves_away_from_zero(spark):
    from litlake.functions.columns import round1
    df = spark.createDataFrame([(0.05,), (0.15,), (-0.25,), (2.675,), (1.0 / 3,)], "x double")
    got = [r[0] for r in df.select(round1("x")).collect()]
    assert got == [0.1, 0.2, -0.3, 2.7, 0.3]
    assert not any(math.isnan(v) for v in got)


def test_network_dimension_lists_seven_codes(spark):
    rows = {r.rede_codigo: (r.rede_nome, r.rede_descricao) for r in silver.dim_network(spark).collect()}
    assert len(rows) == 7
    assert rows["5"] == ("Pública", "Pública (Estadual e Municipal)")
    assert rows["3"] == ("Municipal", "Municipal")
