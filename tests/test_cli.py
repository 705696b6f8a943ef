"""The command-line runner lists jobs and saved queries and rejects unknown
names."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from litlake import __main__ as cli


def test_every_registered_job_is_runnable_from_the_cli():
    jobs = cli.available_jobs()
    for name in ("attainment_by_region", "silver_build", "corrections_landing", "named_query", "target_risk"):
        assert name in jobs
    assert not any(name.startswith("_") for name in jobs)


def test_unknown_job_is_rejected(data_dir):
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", f"{data_dir}/sf0.001"])


def test_unknown_saved_query_is_rejected(spark, data_dir):
    assert cli.main(["named_query", f"{data_dir}/sf0.001", "--query", "no_such_query"]) == 2


def test_runs_a_job_and_saves_its_rows(spark, data_dir, scratch):
    out = f"{scratch}/out"
    assert cli.main(["key_difference", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert [r.sigla_uf for r in spark.read.parquet(out).orderBy("sigla_uf").collect()] == ["DF", "RR"]


def test_blocked_gate_fails_the_run(spark, data_dir):
    # The raw sf0.01 tables carry malformed ids and flags that contradict
    # scores, so blocking rules fail and the run ends with code 2.
    assert cli.main(["silver_quality_gate", f"{data_dir}/sf0.01", "--fail-on-block"]) == 2


def test_a_session_without_a_checkpoint_folder_can_write(data_dir, tmp_path):
    # An empty configuration folder keeps out what this machine sets by default.
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    run = [sys.executable, "-m", "litlake", "rule_volume", f"{data_dir}/sf0.001", "--master", "local[2]"]
    done = subprocess.run(run, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and "Q8" in done.stdout, done.stderr[-2000:]
