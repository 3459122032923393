"""The command line: listing reports and writing one to a new folder."""

from __future__ import annotations

from conftest import data_folder

from reviewlens import jobs
from reviewlens.__main__ import main


def test_list_prints_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "avg_rating" in names and "top_rated_details" in names
    assert "run_on_ingested" not in names


def test_report_writes_a_new_parquet_folder(spark, fresh_dir):
    folder = data_folder("odd")
    out = f"{fresh_dir}/ratings"
    assert main(["report", "avg_rating", "--folder", folder, "--out", out, "--key", "business_id"]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.avg_rating(spark, folder).collect())
