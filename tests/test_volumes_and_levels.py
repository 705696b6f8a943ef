"""Monthly runs against a plain replay, and estimated level distributions
against those published."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from litlake import jobs, schemas
from litlake.plans import levels, silver, volumes
from litlake.plans.corrections_sql import TARGET_VS_RESULT_CORRECTED_SQL
from litlake.plans.students import student_release
from litlake.sources.tables import read_table
from tests.conftest import duck, folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_run_equals_a_replay(spark, data_dir, name):
    root = folder(data_dir, name)
    found = {}
    for r in jobs.volume_alerts(spark, root).collect():
        found.setdefault(r.mes, {})[r.medida] = r.linhas
    con = duck(root)
    months = con.execute("""SELECT date_trunc('month', a)::DATE, count(*) FROM
                            (SELECT min(recebido_em) AS a FROM retificacoes GROUP BY id_evento) GROUP BY 1 ORDER BY 1""").fetchall()
    assert sorted(found) == [m for m, _ in months]
    for month, arrived in months[:: max(1, len(months) // 5)] + months[-1:]:
        after = (month + dt.timedelta(days=32)).replace(day=1)
        con.execute(f"""CREATE OR REPLACE VIEW retificacoes AS SELECT * FROM read_parquet('{root}/retificacoes.parquet')
                        WHERE recebido_em < '{after}'""")
        counts = dict(con.execute(f"SELECT situacao_meta, count(*) FROM ({TARGET_VS_RESULT_CORRECTED_SQL}) GROUP BY 1").fetchall())
        met = con.execute(f"SELECT count(*) FROM ({TARGET_VS_RESULT_CORRECTED_SQL}) WHERE atingiu_meta").fetchone()[0]
        expected = {s: counts.get(s, 0) for s in volumes.STATUSES}
        expected |= {"quarentena": expected["meta_nao_publicada"] + expected["municipio_sem_meta"], "atingiram": met, "retificacoes": arrived}
        assert found[month] == expected, month


def runs(spark, counts):
    rows = [(dt.date(2024, i, 1), "comparavel", n) for i, n in enumerate(counts, 1)]
    return spark.createDataFrame(rows, "mes date, medida string, linhas bigint")


def test_alerts_use_the_median_of_earlier_runs(spark):
    found = volumes.alerts(runs(spark, [10, 20, 40, 10, 0])).orderBy("mes").select("esperado", "implausivel").collect()
    assert list(map(tuple, found)) == [(None, None), (10.0, True), (15.0, True), (20.0, False), (15.0, True)]


def test_a_repeated_run_replaces_its_entry(spark, scratch):
    volumes.record(runs(spark, [10, 20]), f"{scratch}/history")
    volumes.record(runs(spark, [11]), f"{scratch}/history")
    assert sorted(r.linhas for r in volumes.recorded(spark, f"{scratch}/history").collect()) == [11, 20]


def test_no_corrections_give_no_runs(spark, data_dir, scratch):
    root = folder(data_dir, "sf0.001")
    published = {n: read_table(spark, root, n) for n in ("municipios", "metas_municipios", "metas_uf", "metas_brasil")}
    events = spark.createDataFrame([], schemas.BRONZE["retificacoes"])
    assert volumes.replay(spark, published, events, f"{scratch}/none").count() == 0


LEVELS = [f"nivel_{i}" for i in range(9)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_estimated_levels_are_whole(spark, data_dir, name):
    rows = jobs.level_distribution_estimate(spark, folder(data_dir, name)).collect()
    assert rows and len({tuple(r)[:4] for r in rows}) == len(rows)
    for r in rows:
        assert sum(r[c] for c in LEVELS) == pytest.approx(100) and all(0 <= r[c] <= 100 for c in LEVELS)


def test_estimated_levels_beat_the_mean(spark, data_dir):
    """On municipalities that the fit has not seen."""
    root = folder(data_dir, "sf0.1")
    published = jobs.fact_indicator_municipality(spark, root).where("ano = 2024").groupBy("id_municipio", "serie", "rede_codigo").agg(
        *[F.avg(f"proporcao_aluno_{c}").alias(f"p{c}") for c in LEVELS]).dropna()
    both = jobs.level_distribution_estimate(spark, root).where("ano = 2024").join(published, ["id_municipio", "serie", "rede_codigo"]).toPandas()
    unseen = both.id_municipio.str[-1].isin(["0", "1"])
    truth = both[[f"p{c}" for c in LEVELS]].to_numpy()
    error = abs(both[LEVELS].to_numpy() - truth)[unseen].sum(axis=1).mean()
    plain = abs(truth[~unseen].mean(axis=0) - truth)[unseen].sum(axis=1).mean()
    assert error < 0.9 * plain


def test_without_published_levels_all_are_equal(spark):
    results = spark.createDataFrame([(2023, "3500001", "2", "3", 50.0, 740.0)],
                                    "ano long, id_municipio string, serie string, rede string, taxa_alfabetizacao double, media_portugues double")
    raw = results.select("*", *[F.lit(None).cast("double").alias(f"proporcao_aluno_{c}") for c in LEVELS])
    row = levels.level_distribution_estimate(silver.fact_indicator_municipality(raw)).first()
    assert [row[c] for c in LEVELS] == pytest.approx([100 / 9] * 9)


def test_release_reads_every_test_once(spark):
    """Schools of 12, 8 and 1 children: the first is published, the others only together."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(child):
        read.add(1)
        return child

    sizes = {"a": 12, "b": 8, "c": 1, "d": 3}
    rows = [(2024, "3", "SP", "35" if school < "d" else None, school, f"{school}{n}", True, n % 2 == 0, 700.0 + n, 1.0)
            for school, size in sizes.items() for n in range(size)]
    tests = spark.createDataFrame(
        rows, "ano int, rede_codigo string, sigla_uf string, id_municipio string, id_escola string, id_aluno string,"
        " aluno_valido boolean, alfabetizado boolean, proficiencia double, peso_aluno double")
    found = student_release(tests.withColumn("id_aluno", seen("id_aluno")), smallest=9).collect()
    assert {(r.nivel, r.id_municipio, r.id_escola, r.alunos, r.validos) for r in found} == {
        ("escola", "35", "a", 12, 12), ("municipio", "35", None, 9, 9)}
    assert {r.nivel: round(r.taxa_ponderada, 6) for r in found} == {"escola": 50.0, "municipio": 55.555556}
    assert read.value == len(rows)
