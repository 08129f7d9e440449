"""The command line runs a report into a parquet folder."""

from __future__ import annotations

import os
import subprocess
import sys

from kpiforge.__main__ import report_names


def test_every_report_is_offered():
    names = report_names()
    assert "revenue_summary_mart" in names and "kpi_build" in names
    assert len(names) >= 70


def test_cli_writes_the_report(spark, small, tmp_path):
    out = str(tmp_path / "mart")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    cmd = [sys.executable, "-m", "kpiforge", "revenue_summary_mart", small, out]
    subprocess.run(cmd, check=True, env=env, cwd=str(tmp_path), timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("month_start").distinct().count() > 0
