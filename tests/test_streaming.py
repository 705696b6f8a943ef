"""Streams give the one-batch answer whatever the batch sizes, and a restart
from the checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from litlake import jobs
from litlake.sources import bronze
from litlake.streaming import attainment as sa
from litlake.streaming import corrections as sc
from litlake.streaming import sinks
from litlake.streaming import students as ss
from litlake.streaming import streaming_sql
from litlake.streaming.sinks import batch_paths, write_batch
from tests.conftest import assert_same_rows, duck, folder as folder_path


def split_table(src: str, folder: str, parts: int, arrival: str | None = None) -> list[str]:
    """Copy a table as ``parts`` files, in the order of column ``arrival``
    when given (else in row order), with increasing modification times so
    the stream sees the files in that order."""
    table = pq.read_table(src)
    if arrival:
        table = table.sort_by([(arrival, "ascending")])
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def one_batch_answer(data_dir, sql, folder="sf0.01"):
    result = duck(f"{data_dir}/{folder}").execute(sql)
    return [d[0] for d in result.description], result.fetchall()


@pytest.mark.parametrize("folder,max_files", [("sf0.01", 1), ("sf0.01", 3), ("sf0.01", None), ("odd", 2)])
def test_corrections_stream_is_batch_independent(spark, data_dir, scratch, folder, max_files):
    source = f"{scratch}/in"
    split_table(f"{folder_path(data_dir, folder)}/retificacoes.parquet", f"{source}/retificacoes", 6, arrival="recebido_em")
    folders = sc.CorrectionsFolders(f"{scratch}/out")
    sc.run_corrections_stream(spark, source, folders, layout="folder", max_files=max_files)
    names, rows = one_batch_answer(data_dir, streaming_sql.CORRECTIONS_LANDING_SQL, folder)
    landed = sc.landed_events(spark, folders)
    assert landed.columns == names
    assert_same_rows(landed.collect(), rows, names)
    names, rows = one_batch_answer(data_dir, streaming_sql.STREAM_CORRECTIONS_DAILY_SQL, folder)
    assert_same_rows(sc.daily_counts(spark, folders).collect(), rows, names)


def test_corrections_stream_restarts_without_gap_or_duplicate(spark, data_dir, scratch):
    staging = f"{scratch}/staging"
    paths = split_table(f"{data_dir}/sf0.01/retificacoes.parquet", staging, 5, arrival="recebido_em")
    source = f"{scratch}/in/retificacoes"
    os.makedirs(source)
    folders = sc.CorrectionsFolders(f"{scratch}/out")
    for i, path in enumerate(paths):
        os.link(path, f"{source}/{os.path.basename(path)}")
        os.utime(f"{source}/{os.path.basename(path)}", (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (1, 4):
            sc.run_corrections_stream(spark, f"{scratch}/in", folders, layout="folder", max_files=1)
    # A rerun with nothing new changes nothing.
    sc.run_corrections_stream(spark, f"{scratch}/in", folders, layout="folder")
    landed = sc.landed_events(spark, folders)
    assert landed.count() == landed.select("id_evento").distinct().count()
    names, rows = one_batch_answer(data_dir, streaming_sql.CORRECTIONS_LANDING_SQL)
    assert_same_rows(landed.collect(), rows, names)


def test_replayed_batch_is_not_written_twice(spark, scratch):
    from litlake.streaming.sinks import read_batches, write_batch
    df = spark.createDataFrame([(1,), (2,)], "x int")
    # Made up: what an attempt that crashed before its commit would leave.
    df.write.parquet(f"{scratch}/sink/lote-0000000000/crashed")
    os.remove(f"{scratch}/sink/lote-0000000000/crashed/_SUCCESS")
    assert write_batch(df, f"{scratch}/sink", 0) is True
    assert write_batch(df, f"{scratch}/sink", 0) is False
    assert read_batches(spark, f"{scratch}/sink", df.schema).count() == 2


@pytest.mark.parametrize("folder,max_files", [("sf0.01", 1), ("sf0.01", None), ("odd", 2)])
def test_student_stream_equals_one_batch(spark, data_dir, scratch, folder, max_files):
    source = f"{scratch}/in"
    split_table(f"{folder_path(data_dir, folder)}/alunos.parquet", f"{source}/alunos", 4)
    folders = ss.StudentRateFolders(f"{scratch}/out")
    ss.run_student_stream(spark, source, folders, layout="folder", max_files=max_files)
    names, rows = one_batch_answer(data_dir, streaming_sql.STREAM_STUDENT_RATES_SQL, folder)
    got = ss.current_rates(spark, folders)
    assert got.columns == names
    assert_same_rows(got.collect(), rows, names)


def test_student_stream_keeps_totals_across_restart(spark, data_dir, scratch):
    paths = split_table(f"{data_dir}/sf0.01/alunos.parquet", f"{scratch}/staging", 3)
    source = f"{scratch}/in/alunos"
    os.makedirs(source)
    folders = ss.StudentRateFolders(f"{scratch}/out")
    for i, path in enumerate(paths):
        target = f"{source}/{os.path.basename(path)}"
        os.link(path, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        ss.run_student_stream(spark, f"{scratch}/in", folders, layout="folder")
    names, rows = one_batch_answer(data_dir, streaming_sql.STREAM_STUDENT_RATES_SQL)
    assert_same_rows(ss.current_rates(spark, folders).collect(), rows, names)


def test_daily_counts_use_the_utc_day(spark):
    import datetime as dt
    utc = dt.timezone.utc
    # Made-up events published just before and just after midnight UTC.
    rows = [(1, dt.datetime(2024, 3, 1, 23, 59, tzinfo=utc), dt.datetime(2024, 3, 2, 0, 30, tzinfo=utc), "retificacao"),
            (2, dt.datetime(2024, 3, 2, 0, 1, tzinfo=utc), dt.datetime(2024, 3, 1, 23, 0, tzinfo=utc), "retificacao")]
    df = spark.createDataFrame(rows, "id_evento bigint, publicado_em timestamp, recebido_em timestamp, tipo string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = {(str(r.dia), r.eventos, round(r.atraso_maximo_horas, 4)) for r in sc.daily_partials(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {("2024-03-01", 1, 0.5167), ("2024-03-02", 1, -1.0167)}


def test_jobs_stream_folders_resume_and_take_only_new_files(spark, data_dir, scratch):
    """The registered jobs over tables stored as folders of part files."""
    names = {"retificacoes": "recebido_em", "alunos": None}
    parts = {n: split_table(f"{data_dir}/sf0.01/{n}.parquet", f"{scratch}/staging/{n}", 3, a) for n, a in names.items()}
    for name in names:
        os.makedirs(f"{scratch}/in/{name}.parquet")
    root = f"{scratch}/in"
    assert jobs.corrections_landing(spark, root).count() == 0
    assert jobs.stream_student_rates(spark, root).count() == 0
    for step in range(3):
        for name in names:
            os.link(parts[name][step], f"{root}/{name}.parquet/{step}.parquet")
        landed = jobs.corrections_landing(spark, root)
        rates = jobs.stream_student_rates(spark, root)
        batches = batch_paths(spark, sc.CorrectionsFolders(jobs._stream_folder(spark, "retificacoes", root)).landed)
        assert len(batches) == step + 1
    for found, sql in ((landed, streaming_sql.CORRECTIONS_LANDING_SQL), (rates, streaming_sql.STREAM_STUDENT_RATES_SQL),
                       (jobs.stream_corrections_daily(spark, root), streaming_sql.STREAM_CORRECTIONS_DAILY_SQL)):
        columns, rows = one_batch_answer(data_dir, sql)
        assert_same_rows(found.collect(), rows, columns)


def test_only_the_id_ranges_of_a_batch_are_read(spark, scratch):
    ids = spark.createDataFrame([(5, 0), (250_000, 2), (990_000, 9)], "id_evento bigint, faixa bigint")
    write_batch(ids, scratch, 0, ["faixa"])
    # A very late redelivery of event 5, long after later ids have landed.
    found = sc.landed_ids(spark, scratch, [0], before=1)
    assert [r.id_evento for r in found.collect()] == [5]
    assert all("faixa=0" in f for f in found.inputFiles())


def test_merged_student_updates_give_the_same_rates(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(ss, "COMPACT_EVERY", 2)
    split_table(f"{data_dir}/sf0.001/alunos.parquet", f"{scratch}/in/alunos", 5)
    folders = ss.StudentRateFolders(f"{scratch}/out")
    ss.run_student_stream(spark, f"{scratch}/in", folders, layout="folder", max_files=1)
    assert [*batch_paths(spark, folders.merged)] == [1, 3]
    names, rows = one_batch_answer(data_dir, streaming_sql.STREAM_STUDENT_RATES_SQL, "sf0.001")
    assert_same_rows(ss.current_rates(spark, folders).collect(), rows, names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attainment_changes_after_restarts(spark, data_dir, scratch, monkeypatch, folder):
    monkeypatch.setattr(sinks, "MERGE", 3)
    root = folder_path(data_dir, folder)
    paths = split_table(f"{root}/retificacoes.parquet", f"{scratch}/staging", 7, arrival="recebido_em")
    source, folders = f"{scratch}/in/retificacoes", sa.AttainmentFolders(f"{scratch}/out")
    os.makedirs(source)
    for i, path in enumerate(paths):
        os.link(path, f"{source}/{os.path.basename(path)}")
        if i in (2, 6):  # the stream is stopped and started again
            sa.run_attainment_stream(spark, f"{scratch}/in", root, folders, layout="folder", max_files=1)
    found = sa.current_changes(spark, folders).collect()
    # Rows that changed are those that only one of the two whole comparisons has, but for rows of equal verdict.
    key = lambda r: (r.id_municipio, r.ano)
    before, after = (Counter((key(r), r.atingiu_meta, r.situacao_meta) for r in job(spark, root).collect())
                     for job in (jobs.target_vs_result, jobs.target_vs_result_corrected))
    assert Counter((key(r), r.atingiu_antes, r.situacao_antes) for r in found) >= before - after
    assert Counter((key(r), r.atingiu_depois, r.situacao_depois) for r in found) >= after - before
    assert all((r.atingiu_antes, r.situacao_antes) != (r.atingiu_depois, r.situacao_depois) for r in found)
    if folder == "sf0.01":
        assert found and sum((before - after).values()) == len(found)


def test_a_verdict_that_returns_leaves_the_list(spark, data_dir, scratch):
    row = next(r for r in jobs.target_vs_result(spark, f"{data_dir}/sf0.001").collect()
               if r.atingiu_meta and len(r.id_municipio) == 7 and r.ano == 2024)
    schema = sa.EVENTS
    folders = sa.AttainmentFolders(f"{scratch}/out")
    # Made-up corrections: the rate falls to 0, then an older message arrives, then the rate returns.
    for n, (day, value, changed) in enumerate([(5, 0.0, True), (3, row.taxa_alfabetizacao, True), (9, row.taxa_alfabetizacao, False)]):
        when = datetime(2025, 1, day)
        event = (n, when, when, "orgao_federal", "retificacao", "municipios", 2024, row.id_municipio, "3", "2", "taxa_alfabetizacao", value, None)
        spark.createDataFrame([event], schema).write.mode("append").parquet(f"{scratch}/in/retificacoes")
        sa.run_attainment_stream(spark, f"{scratch}/in", f"{data_dir}/sf0.001", folders, layout="folder")
        found = [r for r in sa.current_changes(spark, folders).collect()]
        assert bool(found) == changed and all((r.taxa_depois, r.atingiu_depois) == (0.0, False) for r in found)


def test_folders_read_per_batch_stop_growing(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE", 3)
    rows = lambda n: spark.createDataFrame([(n,)], "x int")
    read = []
    for n in range(28):
        paths = sinks.history_paths(spark, f"{scratch}/h", n)
        read.append(len(paths))
        if n in (9, 17, 27):
            assert sorted(r.x for r in sinks.read_paths(spark, paths, rows(0).schema).collect()) == list(range(n))
        sinks.write_history(rows(n), f"{scratch}/h", n, rows(0).schema, lambda df: df)
    assert max(read) <= 6 and read[27] == 1


def test_landed_tables_can_be_streamed(spark, data_dir, scratch):
    bronze.ingest(spark, f"{data_dir}/sf0.001", f"{scratch}/bronze", ["alunos"], database=None)
    folders = ss.StudentRateFolders(f"{scratch}/out")
    ss.run_student_stream(spark, f"{scratch}/bronze", folders, layout="folder")
    counted = sum(r.alunos for r in ss.current_rates(spark, folders).collect())
    assert counted == spark.read.parquet(f"{data_dir}/sf0.001/alunos.parquet").count() > 0
