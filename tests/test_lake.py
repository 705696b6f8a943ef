"""Landing, catalog, Silver writing and staged publishing on the local file
system and the session catalog."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from litlake import jobs, schemas
from litlake.plans import housekeeping, lake_run, named, publish, quality, silver
from litlake.sources import bronze, catalog, lake
from litlake.sources.lake import table_location
from litlake.streaming import corrections as sc
from tests.conftest import assert_same_rows
from tests.conftest import folder as folder_path
from tests.test_streaming import split_table

RAW6 = ["municipios", "alfabetizacao", "alunos", "metas_municipios", "metas_uf", "metas_brasil"]


def raw(spark, root):
    return {n: spark.read.parquet(f"{root}/{n}.parquet") for n in RAW6}


def clean(spark, root):
    """The raw tables with the rows that break blocking rules removed, so the
    gate passes: valid seven-character ids, one row per result key, flags
    that agree with the cutoff."""
    tables = raw(spark, root)
    ids = F.col("id_municipio")
    good = (F.length(ids) == 7) & F.substring(ids, 1, 2).isin(*["11", "12", "13", "14", "15", "16", "17", "21",
        "22", "23", "24", "25", "26", "27", "28", "29", "31", "32", "33", "35", "41", "42", "43", "50", "51", "52", "53"])
    tables["municipios"] = tables["municipios"].where(good).dropDuplicates(["ano", "id_municipio", "rede"])
    score = F.col("proficiencia")
    agree = score.isNull() | ((score >= 743) & (F.col("alfabetizado") == "1")) | ((score < 743) & (F.col("alfabetizado") == "0"))
    tables["alunos"] = tables["alunos"].where(agree)
    return tables


def test_ingest_lands_every_row_and_is_idempotent(spark, data_dir, scratch):
    root = folder_path(data_dir, "odd")
    first = {r.tabela: r.linhas for r in bronze.ingest(spark, root, f"{scratch}/bronze", database="bronze_t1").collect()}
    assert list(first) == schemas.BRONZE_SOURCES
    for name in schemas.BRONZE_SOURCES:
        source = spark.read.parquet(f"{root}/{name}.parquet")
        landed = spark.table(f"bronze_t1.{name}")
        assert first[name] == source.count() == landed.count()
        assert landed.columns == source.columns
        assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0
    second = {r.tabela: r.linhas for r in bronze.ingest(spark, root, f"{scratch}/bronze", database="bronze_t1").collect()}
    assert second == first
    assert spark.table("bronze_t1.alunos").count() == first["alunos"]


def test_ingest_stops_at_first_failure(spark, data_dir, scratch):
    with pytest.raises(Exception):
        bronze.ingest(spark, f"{data_dir}/sf0.001", f"{scratch}/bronze", ["municipios", "missing_table", "alunos"],
                      database="bronze_t2")
    assert spark.catalog.tableExists("bronze_t2.municipios")
    assert not spark.catalog.tableExists("bronze_t2.alunos")


def test_discover_registers_and_never_drops(spark, data_dir, scratch):
    root = f"{scratch}/bronze"
    bronze.ingest(spark, f"{data_dir}/sf0.001", root, ["municipios", "dicionario"], database=None)
    cols = catalog.discover(spark, root, "bronze_t3")
    assert {r.tabela for r in cols.collect()} == {"municipios", "dicionario"}
    types = {(r.tabela, r.coluna): r.tipo for r in cols.collect()}
    assert types[("municipios", "id_municipio")] == "string" and types[("municipios", "ano")] == "bigint"
    other = f"{scratch}/bronze2"
    bronze.ingest(spark, f"{data_dir}/sf0.001", other, ["alunos"], database=None)
    again = catalog.discover(spark, other, "bronze_t3")
    assert {r.tabela for r in again.collect()} == {"alunos"}
    assert {t.name for t in spark.catalog.listTables("bronze_t3")} == {"municipios", "dicionario", "alunos"}


def test_audit_lists_and_checks_types(spark, data_dir, scratch):
    bronze.ingest(spark, f"{data_dir}/sf0.001", f"{scratch}/bronze", database="bronze_t4")
    listing = {r.tabela: (r.colunas, r.linhas) for r in catalog.audit(spark, "bronze_t4").collect()}
    assert len(listing) == 7 and listing["dicionario"] == (4, 27)
    bad = spark.createDataFrame([(1,)], "id_municipio int")
    bad.write.parquet(f"{scratch}/bad")
    spark.sql("DROP TABLE IF EXISTS bronze_t4.alunos")
    spark.sql(f"CREATE TABLE bronze_t4.alunos USING parquet LOCATION '{scratch}/bad'")
    with pytest.raises(catalog.CatalogAuditError, match="alunos"):
        catalog.audit(spark, "bronze_t4")


def test_silver_build_writes_declared_schemas(spark, data_dir, scratch):
    report = publish.build_and_write(spark, raw(spark, folder_path(data_dir, "odd")), f"{scratch}/silver", database="silver_t5")
    counts = {(r.camada, r.tabela): r.linhas for r in report.collect()}
    assert counts[("bronze", "municipios")] == counts[("silver", "fato_indicador_municipio")]
    assert counts[("bronze", "alunos")] == counts[("silver", "fato_aluno")]
    assert counts[("bronze", "alfabetizacao")] == counts[("silver", "fato_indicador_uf")]
    assert counts[("silver", "quarentena")] <= counts[("silver", "meta_vs_resultado")]
    for name, schema in schemas.SILVER.items():
        table = spark.table(f"silver_t5.{name}")
        assert [(f.name, f.dataType) for f in table.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
        assert table.count() == counts[("silver", name)]


def test_empty_quarantine_replaces_previous(spark, data_dir, scratch):
    tables = raw(spark, f"{data_dir}/sf0.001")
    publish.build_and_write(spark, tables, f"{scratch}/silver", database="silver_t6")
    assert spark.table("silver_t6.quarentena").count() > 0
    tables["municipios"] = tables["municipios"].where(F.col("ano") < 2024)
    publish.build_and_write(spark, tables, f"{scratch}/silver", database="silver_t6")
    assert spark.table("silver_t6.quarentena").count() == 0


def test_staged_publish_blocks_and_keeps_published(spark, data_dir, scratch):
    good = clean(spark, f"{data_dir}/sf0.01")
    published = publish.staged_publish(spark, good, scratch, database="silver_t7")
    assert all(r.publicada for r in published.collect())
    before = {n: table_location(spark, f"silver_t7.{n}") for n in schemas.SILVER}
    rows = spark.table("silver_t7.fato_indicador_municipio").count()
    with pytest.raises(quality.QualityGateError, match="Q2"):
        publish.staged_publish(spark, raw(spark, f"{data_dir}/sf0.01"), scratch, database="silver_t7")
    assert {n: table_location(spark, f"silver_t7.{n}") for n in schemas.SILVER} == before
    assert spark.table("silver_t7.fato_indicador_municipio").count() == rows
    reports = [p for p in os.listdir(f"{scratch}/reports") if p.endswith(".md")]
    assert len(reports) == 2
    blocked = publish.staged_publish(spark, raw(spark, f"{data_dir}/sf0.01"), scratch, database="silver_t7",
                                     raise_on_block=False)
    assert not any(r.publicada for r in blocked.collect())


def test_saved_queries_export_csv(spark, data_dir, scratch):
    publish.build_and_write(spark, raw(spark, f"{data_dir}/sf0.01"), f"{scratch}/silver")
    runs = {r.consulta: r.linhas for r in named.run_saved(spark, "all", scratch).collect()}
    assert list(runs) == list(named.saved_queries())
    for name, query in named.saved_queries().items():  # the SQL and the report of the same name agree
        report = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
        assert_same_rows(spark.sql(query.text).collect(), report.collect(), report.columns)
    folder = [p for p in os.listdir(scratch) if p.startswith("furthest_from_target_")][0]
    saved = spark.read.option("header", True).csv(f"{scratch}/{folder}")
    assert saved.count() == runs["furthest_from_target"] == 30
    assert saved.columns == ["id_municipio", "sigla_uf", "regiao", "taxa_realizada", "meta", "distancia"]
    with pytest.raises(KeyError):
        named.run_saved(spark, "no_such_query", scratch)


def test_a_run_over_all_layers(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    os.makedirs(f"{scratch}/saved")
    with open(f"{scratch}/saved/by_network.sql", "w") as file:
        file.write("-- Linhas por rede\nSELECT rede_codigo, count(*) AS n FROM silver.fato_aluno GROUP BY ALL")
    with pytest.raises(quality.QualityGateError, match="Q2") as blocked:
        lake_run.run_lake(spark, root, scratch, queries=f"{scratch}/saved")
    rows = {(r.etapa, r.item): (r.linhas, r.aprovado) for r in blocked.value.rows.collect()}
    assert len(rows) == 7 + 8 + 8 + 1 and rows["consulta", "by_network"][0] > 0
    assert rows["bronze", "municipios"] == rows["silver", "fato_indicador_municipio"] == (spark.read.parquet(f"{root}/municipios.parquet").count(), None)
    assert rows["qualidade", "Q8"] == (None, True)
    assert len([name for name in os.listdir(f"{scratch}/reports") if name.endswith(".md")]) == 1


def test_rules_judge_silver_as_written(spark, data_dir, monkeypatch):
    """One row is lost between building and writing, which only a count of the
    written table can show."""
    put = publish.write_snapshot

    def losing(df, path, *args, **kwargs):
        return put(df.limit(df.count() - 1) if path.endswith("fato_indicador_municipio") else df, path, *args, **kwargs)

    whole = {r.id: r.aprovado for r in jobs.silver_quality_gate(spark, f"{data_dir}/sf0.001").collect()}
    monkeypatch.setattr(publish, "write_snapshot", losing)
    assert whole["Q8"] and not {r.id: r.aprovado for r in jobs.silver_quality_gate(spark, f"{data_dir}/sf0.001").collect()}["Q8"]
    volume = jobs.quality_scorecard(spark, f"{data_dir}/sf0.001").where("regra = 'Q8'").first()
    assert volume.observado == volume.esperado - 1 and not volume.aprovado


def test_preview_rows_are_input_rows(spark, data_dir):
    from litlake import jobs
    root = folder_path(data_dir, "odd")
    preview = jobs.preview_rows(spark, root)
    source = spark.read.parquet(f"{root}/municipios.parquet")
    assert preview.columns == source.columns
    assert preview.count() == min(20, source.count())
    # Every previewed row occurs in the input at least as often as shown.
    assert preview.exceptAll(source).count() == 0


def test_declare_silver_creates_declared_tables(spark, scratch):
    declared = catalog.declare_silver(spark, f"{scratch}/silver", "silver_t8")
    assert len(declared) == 8
    for name, schema in schemas.SILVER.items():
        table = spark.table(f"silver_t8.{name}")
        assert table.schema.simpleString() == schema.simpleString()
        assert table.count() == 0


def test_extract_counts_while_writing(spark, data_dir, scratch):
    from litlake.sources.lake import write_snapshot
    from litlake.sources.tables import extract
    df, observation = extract(spark, f"{data_dir}/sf0.001", "alunos")
    written = write_snapshot(df, f"{scratch}/alunos")
    assert observation.get["rows"] == written == spark.read.parquet(f"{data_dir}/sf0.001/alunos.parquet").count()


def test_landing_saves_provenance(spark, data_dir, scratch):
    import json
    from litlake.sources.lake import content_checksum
    root = folder_path(data_dir, "odd")
    bronze.ingest(spark, root, f"{scratch}/bronze", ["municipios"], database=None, run_id="r1")
    bronze.ingest(spark, root, f"{scratch}/bronze", ["municipios"], database=None, run_id="r2")
    manifests = [json.loads(open(f"{scratch}/bronze/municipios/{r}/_manifest.json").read()) for r in ("r1", "r2")]
    source = spark.read.parquet(f"{root}/municipios.parquet")
    assert manifests[0]["linhas"] == source.count() == spark.read.parquet(f"{scratch}/bronze/municipios/r1").count()
    # The checksum depends on content only: both landings agree, and so does
    # the source read in a different partitioning.
    assert manifests[0]["checksum"] == manifests[1]["checksum"]
    assert manifests[0]["checksum"] == str(source.repartition(5).agg(content_checksum(source)).first()[0])
    assert manifests[0]["origem"].endswith("municipios.parquet")


def test_gold_build_writes_and_points_tables(spark, data_dir, scratch):
    from litlake.plans import analytics_sql, gold
    from tests.conftest import assert_same_rows, duck
    root = folder_path(data_dir, "odd")
    built = silver.build_silver(spark, raw(spark, root))
    report = {r.tabela: r.linhas for r in gold.build_gold(spark, built, f"{scratch}/gold", "gold_t9").collect()}
    assert set(report) == set(gold.gold_tables(built))
    con = duck(root)
    result = con.execute(analytics_sql.BALANCED_PANEL_SQL)
    names = [d[0] for d in result.description]
    panel = spark.table("gold_t9.painel_balanceado")
    assert panel.count() == report["painel_balanceado"]
    assert_same_rows(panel.collect(), result.fetchall(), names)


def test_catalog_reads_match_path_reads(spark, data_dir, scratch):
    from litlake.sources.tables import read_catalog_tables, read_tables
    root = f"{data_dir}/sf0.001"
    bronze.ingest(spark, root, f"{scratch}/bronze", ["municipios", "metas_uf"], database="bronze_t10")
    by_name = read_catalog_tables(spark, "bronze_t10", ["municipios", "metas_uf"])
    by_path = read_tables(spark, root, ["municipios", "metas_uf"])
    for name in by_name:
        assert by_name[name].columns == by_path[name].columns
        assert by_name[name].exceptAll(by_path[name]).count() == 0
        assert by_path[name].exceptAll(by_name[name]).count() == 0


def test_first_available_location_wins_and_missing_data_raises(spark, data_dir, scratch):
    from litlake.sources.tables import read_first_available
    os.makedirs(f"{scratch}/empty")
    spark.read.parquet(f"{data_dir}/sf0.001/metas_uf.parquet").write.parquet(f"{scratch}/second")
    df = read_first_available(spark, [f"{scratch}/absent", f"{scratch}/empty", f"{scratch}/second",
                                      f"{data_dir}/sf0.001/metas_brasil.parquet"])
    assert df.count() == 81
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [f"{scratch}/absent", f"{scratch}/empty"])


def test_partitioned_silver_reads_back_in_declared_order(spark, data_dir, scratch):
    tables = raw(spark, f"{data_dir}/sf0.001")
    publish.build_and_write(spark, tables, f"{scratch}/silver", database=None, run_id="p1",
                            partition_by={"fato_aluno": ["ano"]})
    path = f"{scratch}/silver/p1/{schemas.SILVER_FOLDERS['fato_aluno']}"
    assert sorted(p for p in os.listdir(path) if p.startswith("ano=")) == ["ano=2023", "ano=2024"]
    back = publish.read_silver(spark, path, "fato_aluno")
    assert back.schema.simpleString() == schemas.SILVER["fato_aluno"].simpleString()
    plan = back.where("ano = 2024")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "(ano#" in plan
    assert back.count() == tables["alunos"].count()


def test_locations_with_quotes_are_registered(spark, data_dir, scratch):
    from litlake.sources.lake import point_table, table_location
    odd_path = f"{scratch}/it's here"
    spark.read.parquet(f"{data_dir}/sf0.001/metas_brasil.parquet").write.parquet(odd_path)
    point_table(spark, "bronze_t11.metas_brasil", odd_path)
    assert spark.table("bronze_t11.metas_brasil").count() == 3
    assert table_location(spark, "bronze_t11.metas_brasil").endswith("it's here")


def test_rerun_after_a_stop_mid_publish_leaves_whole_tables(spark, data_dir, scratch, monkeypatch):
    good = clean(spark, f"{data_dir}/sf0.001")
    publish.staged_publish(spark, good, scratch, database="silver_t12", run_id="run1")
    original = publish.point_table
    calls = {"n": 0}

    def stop_after_three(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] > 3:
            raise RuntimeError("simulated stop")
        return original(*args, **kwargs)

    monkeypatch.setattr(publish, "point_table", stop_after_three)
    with pytest.raises(RuntimeError):
        publish.staged_publish(spark, good, scratch, database="silver_t12", run_id="run2")
    runs = {n: table_location(spark, f"silver_t12.{n}").split("/silver_runs/")[1].split("/")[0] for n in schemas.SILVER}
    assert set(runs.values()) == {"run1", "run2"}
    monkeypatch.setattr(publish, "point_table", original)
    publish.staged_publish(spark, good, scratch, database="silver_t12", run_id="run3")
    for name in schemas.SILVER:
        location = table_location(spark, f"silver_t12.{name}")
        assert "/silver_runs/run3/" in location
        assert spark.table(f"silver_t12.{name}").count() == spark.read.parquet(location).count()


def test_each_layer_reads_what_the_one_before_wrote(spark, data_dir, scratch):
    bronze.ingest(spark, f"{data_dir}/sf0.001", f"{scratch}/bronze")
    report = {(r.camada, r.tabela): r.linhas for r in jobs.silver_from_bronze(spark, f"{scratch}/bronze").collect()}
    assert report["bronze", "municipios"] == report["silver", "fato_indicador_municipio"] > 0
    assert jobs.gate_published(spark, f"{scratch}/bronze").count() == 8
    saved = jobs.query_published(spark)
    assert saved.where("linhas > 0").count() > 0


def test_a_changed_schema_keeps_the_table_registered(spark, scratch, monkeypatch):
    spark.range(2).write.parquet(f"{scratch}/a")
    spark.sql("SELECT 'x' AS id, 1 AS extra").write.parquet(f"{scratch}/b")
    lake.point_table(spark, "mudanca.tabela", f"{scratch}/a")
    statements = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
    lake.point_table(spark, "mudanca.tabela", f"{scratch}/b")
    assert [tuple(r) for r in spark.table("mudanca.tabela").collect()] == [("x", 1)]
    assert not any("DROP" in s for s in statements)
    lake.point_table(spark, "mudanca.tabela", f"{scratch}/a")
    assert sorted(tuple(r) for r in spark.table("mudanca.tabela").collect()) == [(0, None), (1, None)]


def test_jobs_write_the_tables_they_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job, table in ((jobs.corrections_merge, "municipios_retificados"), (jobs.quarantine_rows, "quarentena")):
        assert job(spark, root).count() == spark.table(f"silver.{table}").count()
    assert jobs.rule_volume(spark, root).first().silver == spark.table("silver.fato_indicador_municipio").count()


def test_housekeeping_changes_nothing_for_readers(spark, data_dir, scratch):
    root, landed = folder_path(data_dir, "odd"), f"{scratch}/bronze"
    small = spark.read.parquet(f"{root}/dicionario.parquet").limit(3)
    bronze.land_table(spark, small, landed, "dicionario", "20200101T000000Z-a", database=None)
    os.makedirs(f"{landed}/dicionario/20200102T000000Z-stopped")  # never completed, so no copy
    for _ in range(2):
        bronze.ingest(spark, root, landed, ["dicionario", "municipios"], database=None)

    source, folders = f"{scratch}/in", sc.CorrectionsFolders(f"{scratch}/out")
    split_table(f"{root}/retificacoes.parquet", f"{source}/retificacoes", 4, arrival="recebido_em")
    later = f"{source}/retificacoes/part-0003.parquet"
    os.rename(later, f"{scratch}/later.parquet")
    stream = lambda: sc.run_corrections_stream(spark, source, folders, layout="folder", max_files=1)
    stream()
    rows = lambda: sorted(map(repr, sc.landed_events(spark, folders).collect()))
    before = rows()

    tidy = lambda: {r.tabela: tuple(r)[1:] for r in housekeeping.tidy(
        spark, landed, folders, ["dicionario", "municipios"], archive="archive_t").collect()}
    first = tidy()
    assert first["dicionario"][1:3] == (1, 2) and first["municipios"][1:3] == (1, 1)
    assert first["dicionario"][0] == spark.read.parquet(f"{root}/dicionario.parquet").count()
    assert first["retificacoes"][:3] == (len(before), 1, 0)
    assert first["retificacoes"][3] >= 3 and first["retificacoes"][4] == 1
    assert rows() == before
    old = spark.table("archive_t.dicionario_20200101t000000z_a")
    assert sorted(map(repr, old.collect())) == sorted(map(repr, small.collect()))
    assert len(spark.catalog.listTables("archive_t")) == 3
    again = tidy()
    assert again["retificacoes"] == (len(before), 1, 0, 1, 1) and again["dicionario"] == first["dicionario"]

    os.rename(f"{scratch}/later.parquet", later)  # the stream goes on after the merge
    stream()
    events = spark.read.parquet(f"{root}/retificacoes.parquet").select("id_evento").distinct().count()
    assert len(rows()) == events > len(before)
    with pytest.raises(ValueError):
        housekeeping.archive_copies(spark, landed, "dicionario", keep=0)


def test_tidying_what_the_jobs_landed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        jobs.bronze_ingest(spark, root)
    tidied = {r.tabela: r for r in jobs.tidy_lake(spark, root).collect()}
    assert set(tidied) == {*schemas.BRONZE_SOURCES, "retificacoes"}
    assert all(r.copias == 1 for r in tidied.values())
    assert all(tidied[n].arquivadas >= 1 for n in schemas.BRONZE_SOURCES)
    assert tidied["alunos"].linhas == spark.read.parquet(f"{root}/alunos.parquet").count()
