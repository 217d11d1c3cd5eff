"""The command-line runner lists every job and runs one into a Parquet folder."""

from __future__ import annotations

import json
import os

import pytest

from marquee.__main__ import main
from marquee.jobs import table_jobs
from marquee.sources.sinks import collect_result


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == list(table_jobs())


def test_run_writes_the_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "genre_average_rating")
    assert main(["run", "genre_average_rating", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["genre", "avg_rating"]
    assert spark.read.parquet(out).count() > 0


def test_a_small_result_is_printed_whole(spark, data_root, capsys):
    base = os.path.join(data_root, "sf0.001")
    assert main(["run", "genre_average_rating", "--tables", base, "--json"]) == 0
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert {r["genre"]: r["avg_rating"] for r in printed} == dict(map(tuple, table_jobs()["genre_average_rating"](spark, base).collect()))


def test_a_large_result_is_not_collected(spark):
    assert len(collect_result(spark.range(5), 5)) == 5
    with pytest.raises(ValueError):
        collect_result(spark.range(6), 5)
