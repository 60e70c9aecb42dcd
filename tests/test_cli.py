"""The command-line entry point."""

from __future__ import annotations

import os

from pricepanel.__main__ import job_names, main
from pricepanel.plans import jobs


def test_every_job_is_listed():
    names = job_names()
    assert "return_to_risk_ratio" in names and "materialize_marts" in names
    assert "bars" not in names and "feed" not in names


def test_run_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "best")
    assert main(["run", "best_day", sf0001, "--output", out]) == 0
    assert sorted(spark.read.parquet(out).collect()) == sorted(jobs.best_day(spark, sf0001).collect())
