"""Quality rules fail on broken input and pass on clean input; reports on
hand-written rows."""

from __future__ import annotations

from tests.conftest import folder as folder_path

import pytest
from pyspark.sql import functions as F

from litlake import schemas
from litlake.operators.sets import surplus_rows
from litlake.plans import analytics, expectations, quality, silver
from tests.test_silver_edge_cases import comparison, results

STUDENT_SPEC = schemas.BRONZE["alunos"]


def students(spark, rows):
    """rows: (ano, id_municipio, presenca, preenchimento, alfabetizado, score, weight)."""
    full = [(a, m, "e1", f"s{i}", "1", "2", "3", p, c, lit, s, w) for i, (a, m, p, c, lit, s, w) in enumerate(rows)]
    return spark.createDataFrame(full, STUDENT_SPEC)


def test_weighted_rate_example(spark):
    df = silver.fact_student(students(spark, [
        (2024, "1", "1", "1", "1", 800.0, 3.0), (2024, "1", "1", "1", "0", 700.0, 1.0),
        (2024, "1", "0", "0", "0", None, 1.0), (2024, "1", "0", "0", "0", None, 1.0)]))
    r = analytics.weighted_rate(df).first()
    assert (r.taxa_ingenua, r.taxa_ponderada, r.diferenca) == (25.0, 75.0, 50.0)


def test_weighted_rate_without_valid_students_is_null(spark):
    df = silver.fact_student(students(spark, [(2024, "1", "0", "0", "0", None, 1.0)]))
    assert analytics.weighted_rate(df).first().taxa_ponderada is None


def test_year_over_year_drops_state_with_one_year(spark):
    ind = silver.fact_indicator_municipality(results(spark, [
        (2023, "3500001", "3", 40.0, None), (2024, "3500001", "3", 50.0, None), (2024, "3500002", "3", 60.0, None),
        (2024, "4100001", "3", 60.0, None)]))
    rows = analytics.year_over_year(ind).collect()
    assert [(r.sigla_uf, r.taxa_2023, r.taxa_2024, r.variacao) for r in rows] == [("SP", 40.0, 55.0, 15.0)]


def test_attainment_rate_is_zero_without_comparable_rows(spark):
    tvr = comparison(spark, [(2023, "1", "3", 40.0, None)], [])
    r = analytics.attainment_rate(tvr).first()
    assert (r.atingiram, r.comparaveis, r.percentual) == (0, 0, 0.0)


def test_furthest_from_target_breaks_ties_by_id(spark):
    tvr = comparison(spark, [(2024, i, "3", 50.0, None) for i in ["3", "1", "2"]],
                     [(2023, i, "Municipal", {2024: 60.0}, "1") for i in ["1", "2", "3"]])
    assert [r.id_municipio for r in analytics.furthest_from_target(tvr, 2024, 2).collect()] == ["1", "2"]


def test_q1_orphans_include_null_ids(spark):
    tvr = spark.createDataFrame([("1",), ("2",), (None,)], "id_municipio string")
    dim = spark.createDataFrame([("1",)], "id_municipio string")
    r = quality.rule_referential(tvr, dim).first()
    assert (r.observado, r.aprovado) == (2, False)


def test_q2_length_and_type(spark):
    df = spark.createDataFrame([("123456",), ("ABCDEFG",), (None,), ("3100012 ",)], "id_municipio string")
    r = quality.rule_id_format(df).first()
    assert (r.tipo, r.observado, r.aprovado) == ("string", 2, False)
    ints = spark.createDataFrame([(1234567,)], "id_municipio int")
    r = quality.rule_id_format(ints).first()
    assert (r.tipo, r.aprovado) == ("int", False)
    clean = spark.createDataFrame([("ABCDEFG",), (None,)], "id_municipio string")
    assert quality.rule_id_format(clean).first().aprovado is True


def test_q3_counts_groups_and_x8_counts_surplus(spark):
    df = spark.createDataFrame([(2024, "1", "3")] * 3 + [(2024, "2", "3")], "ano int, id_municipio string, rede_codigo string")
    assert quality.rule_unique_key(df).first().observado == 1
    r = surplus_rows(df, ["ano", "id_municipio", "rede_codigo"]).first()
    assert (r.linhas, r.distintas, r.excedentes) == (4, 2, 2)


def test_x8_student_in_both_years(spark):
    df = spark.createDataFrame([(2023, "a"), (2024, "a")], "ano int, id_aluno string")
    assert surplus_rows(df, ["ano", "id_aluno"]).first().excedentes == 0
    assert surplus_rows(df, ["id_aluno"]).first().excedentes == 1


def test_q4_hierarchy(spark):
    dim = silver.dim_territory(results(spark, [(2024, "3550308", "3", 1.0, None), (2024, "9900001", "3", 1.0, None)]))
    r = quality.rule_hierarchy(dim).first()
    assert (r.observado, r.aprovado) == (1, False)


def test_q5_cutoff_example(spark):
    raw = students(spark, [(2024, "1", "1", "1", "0", 743.0, 1.0), (2024, "1", "1", "1", "1", 742.0, 1.0),
                           (2024, "1", "1", "1", None, 800.0, 1.0), (2024, "1", "1", "1", "1", None, 1.0)])
    r = quality.rule_cutoff(raw).first()
    assert (r.observado, r.testados, r.aprovado) == (2, 3, False)


def test_q7_fails_but_gate_passes(spark, scratch):
    bronze = {
        "municipios": results(spark, [(2023, "3550308", "3", 50.0, 1.0), (2024, "3550308", "3", 50.0, 1.0)]),
        "alunos": students(spark, [(2024, "3550308", "1", "1", "1", 800.0, 1.0)]),
    }
    built = {
        "fato_indicador_municipio": silver.fact_indicator_municipality(bronze["municipios"]),
        "dim_territorio": silver.dim_territory(bronze["municipios"]),
    }
    built["meta_vs_resultado"] = silver.target_vs_result(built["fato_indicador_municipio"],
                                                         spark.createDataFrame([], schemas.SILVER["fato_meta"]))
    rules = {r.id: r for r in quality.evaluate_rules(built, bronze).collect()}
    assert rules["Q7"].aprovado is False and rules["Q7"].bloqueia is False
    assert not any(r.bloqueia for r in rules.values())
    gate = quality.run_gate(spark, built, bronze, f"{scratch}/reports")
    assert gate.count() == 8


def test_q8_gate_raises_after_saving_report(spark, scratch):
    bronze = {
        "municipios": results(spark, [(2024, "3550308", "3", 50.0, 1.0), (2024, "3550309", "3", 50.0, 1.0)]),
        "alunos": students(spark, [(2024, "3550308", "1", "1", "1", 800.0, 1.0)]),
    }
    indicator = silver.fact_indicator_municipality(bronze["municipios"]).where(F.col("id_municipio") != "3550309")
    built = {"fato_indicador_municipio": indicator, "dim_territorio": silver.dim_territory(bronze["municipios"]),
             "meta_vs_resultado": silver.target_vs_result(indicator, spark.createDataFrame([], schemas.SILVER["fato_meta"]))}
    with pytest.raises(quality.QualityGateError, match="Q8"):
        quality.run_gate(spark, built, bronze, f"{scratch}/reports")
    report = spark.read.text(f"{scratch}/reports/*").collect()
    text = "\n".join(r.value for r in report)
    assert "REPROVADA" in text and "| Q8 |" in text


def test_expect_unique_reports_every_row_of_a_group(spark):
    df = spark.createDataFrame([("1", 2024, "2", "3")] * 3 + [(None, None, None, None)] * 2,
                               "id_municipio string, ano bigint, serie string, rede string")
    r = expectations.expect_unique(df, "municipios", ["id_municipio", "ano", "serie", "rede"]).first()
    assert (r.repetidas, r.passou) == (3, False)


def test_expect_between_is_inclusive_and_skips_nan(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (100.01,), (float("nan"),), (None,), (-1.0,)], "taxa_alfabetizacao double")
    r = expectations.expect_between(df, "municipios", [("taxa_alfabetizacao", 0.0, 100.0)]).first()
    assert (r.fora, r.passou) == (2, False)


def test_expect_in_parent_skips_nulls(spark):
    parent = spark.createDataFrame([("1",)], "id_municipio string")
    child = spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "id_municipio string")
    r = expectations.expect_in_parent(child, "alunos", "id_municipio", parent, "id_municipio").first()
    assert (r.fora, r.passou) == (2, False)


def test_suites_never_raise_and_save_json(spark, data_dir, scratch):
    root = folder_path(data_dir, "odd")
    tables = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("municipios", "metas_municipios", "alunos")}
    summary = {r.tabela: (r.passou, r.expectativas) for r in expectations.run_suites(spark, tables, scratch).collect()}
    assert {k: v[1] for k, v in summary.items()} == {"municipios": 4, "metas_municipios": 10, "alunos": 4}
    assert spark.read.json(f"{scratch}/resultados/*").count() == 18
    assert spark.read.text(f"{scratch}/suites/*").count() == 3
    assert spark.read.json(f"{scratch}/resumo").first().tabelas_verificadas == 3
