"""Physical plans: filters and columns reach the Parquet scans, unused
target levels are pruned, and row-wise conforming adds no shuffle."""

from __future__ import annotations

import os
import re

import pytest

from litlake import jobs
from litlake.operators.sets import surplus_copies, surplus_rows
from litlake.plans.corrections import merge_corrections
from litlake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_target_comparison_prunes_and_pushes_down(spark, data_dir):
    plan = plan_of(jobs.attainment_by_region(spark, f"{data_dir}/sf0.001"))
    files = scans(plan)
    # State and national targets are never read by the municipal comparison.
    assert not any("metas_uf" in s or "metas_brasil" in s for s in files)
    results = [s for s in files if "municipios.parquet" in s and "metas_" not in s]
    assert len(results) == 1
    assert "EqualTo(rede,3)" in results[0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", results[0]).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["ano", "id_municipio", "rede", "taxa_alfabetizacao"]


def test_student_reports_read_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.weighted_rate(spark, f"{data_dir}/sf0.001"))
    [scan] = scans(plan)
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == [
        "alfabetizado", "peso_aluno", "preenchimento_caderno", "presenca"]


def test_corrections_merge_pushes_the_table_filter(spark, data_dir):
    results, events = (read_table(spark, f"{data_dir}/sf0.001", n) for n in ("municipios", "retificacoes"))
    plan = plan_of(merge_corrections(results, events))
    feed = [s for s in scans(plan) if "retificacoes" in s]
    assert feed and "EqualTo(tabela,municipios)" in feed[0]


def test_aggregations_are_partial_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.school_rates(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_year_filter_reaches_the_student_scan(spark, data_dir):
    [scan] = scans(plan_of(jobs.band_distribution(spark, f"{data_dir}/sf0.001")))
    assert "EqualTo(ano,2024)" in scan


@pytest.mark.parametrize("job", [
    jobs.attainment_by_region, jobs.attainment_by_state, jobs.attainment_by_level, jobs.furthest_from_target,
    jobs.year_over_year, jobs.balanced_panel, jobs.stalled_municipalities, jobs.required_yearly_gain,
])
def test_year_filters_reach_the_results_scan(spark, data_dir, scratch, job):
    """As pushed filters, and as partition filters where years are folders."""
    root = f"{data_dir}/sf0.001"
    for name in ("metas_municipios", "metas_uf", "metas_brasil"):
        os.symlink(f"{root}/{name}.parquet", f"{scratch}/{name}.parquet")
    read_table(spark, root, "municipios").write.partitionBy("ano").parquet(f"{scratch}/municipios.parquet")
    for folder, kind in ((root, "PushedFilters"), (scratch, "PartitionFilters")):
        [scan] = [s for s in scans(plan_of(job(spark, folder))) if "/municipios.parquet" in s]
        filters = re.search(rf"{kind}: \[(.*?)\], [A-Z]", scan).group(1)
        assert "ano" in filters and "2024" in filters


def keyed_aggregates(df) -> list[str]:
    return re.findall(r"Aggregate\(keys=\[([^\]]+)\]", plan_of(df))


def test_surplus_copies_are_counted_without_holding_rows(spark):
    nan = float("nan")
    rows = [(0.0, None, "a"), (-0.0, None, "a"), (nan, "a", None), (nan, "a", None), (None, "a", None), (None, None, "a")]
    counted = surplus_copies(spark.createDataFrame(rows, "x double, y string, z string"))
    assert tuple(counted.first()) == (6, 4, 2)
    assert keyed_aggregates(counted) == []


def test_surplus_rows_are_counted_without_holding_keys(spark):
    counted = surplus_rows(spark.createDataFrame([(1, None), (1, None), (None, "a"), (1, "a")], "x int, y string"), ["x", "y"])
    assert tuple(counted.first()) == (4, 3, 1)
    assert keyed_aggregates(counted) == []
