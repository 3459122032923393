"""New files, stopped runs and odd file names between two runs of a job."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import data_folder

from reviewlens import jobs
from reviewlens.plans.reports import run_reports
from reviewlens.sources.lines import read_text_lines
from reviewlens.sources.storage import staging_path
from reviewlens.sources.tables import SourceTables
from reviewlens.streaming.tables import BatchTable

# Made-up lines for these tests.
BUSINESS = "file string, offset bigint, line string"


def _add(spark, folder, table, file, lines):
    rows = [(file, i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, BUSINESS).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_text_reader_sees_a_file_added_between_two_reads(spark, fresh_dir):
    with open(f"{fresh_dir}/a.txt", "w") as f:
        f.write("one\ntwo\n")
    assert read_text_lines(spark, fresh_dir).count() == 2
    with open(f"{fresh_dir}/b.txt", "w") as f:
        f.write("three\nfour\nfive\n")
    assert read_text_lines(spark, fresh_dir).count() == 5


def test_reports_see_files_added_between_two_calls(spark, fresh_dir):
    _add(spark, fresh_dir, "business_lines", "a", ["b1^1 Stanford Way Palo Alto, CA^[Food]"])
    _add(spark, fresh_dir, "review_lines", "a", ["r1^u1^b1^4", "r2^u2^b2^5"])
    names = ["reviews_in_place", "businesses_in_place", "unreviewed_businesses",
             "conflicting_business_rows"]
    before = {n: getattr(jobs, n)(spark, fresh_dir).count() for n in names}
    assert list(before.values()) == [1, 1, 0, 0]
    _add(spark, fresh_dir, "business_lines", "b", [
        "b2^2 Stanford Way Palo Alto, CA^[Food]", "b3^3 Elm St Palo Alto, CA^[Food]",
        "b1^1 Stanford Way Palo Alto, CA^[Bars]",
    ])
    after = {n: getattr(jobs, n)(spark, fresh_dir).count() for n in names}
    assert list(after.values()) == [2, 4, 1, 2]


def test_a_staging_folder_left_behind_is_not_read(spark, fresh_dir):
    df = spark.range(3)
    table = BatchTable(spark, f"{fresh_dir}/t", df.schema)
    table.append(df, 1)
    shutil.copytree(table.batch_path(1), staging_path(table.batch_path(2)))
    assert table.read().count() == 3
    assert spark.read.parquet(table.batches_path).count() == 3


def test_a_stopped_report_run_can_be_repeated(spark, fresh_dir, monkeypatch):
    from reviewlens.plans import reports

    tables = SourceTables.from_folder(spark, data_folder("sf0.001"))
    whole = reports.write_avg_rating

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(reports, "write_avg_rating", stop)
    with pytest.raises(KeyboardInterrupt):
        run_reports(spark, tables, f"{fresh_dir}/out")
    assert not os.path.exists(f"{fresh_dir}/out")
    monkeypatch.setattr(reports, "write_avg_rating", whole)
    assert run_reports(spark, tables, f"{fresh_dir}/out").count() == 8


@pytest.mark.parametrize("name", ["a 1.txt", "50%.txt", "a+b.txt", "caf\u00e9.txt"])
def test_file_names_come_back_as_they_are(spark, fresh_dir, name):
    root = f"{fresh_dir}/in put"
    os.makedirs(root)
    with open(f"{root}/{name}", "w") as f:
        f.write("x\n")
    assert [r.file for r in read_text_lines(spark, root, root=root).collect()] == [name]


def test_empty_tables_give_empty_reports(spark, fresh_dir):
    from conftest import line_table

    empty = line_table(spark, {})
    written = run_reports(spark, SourceTables(empty, empty), f"{fresh_dir}/out")
    assert {r.n_rows for r in written.collect()} == {0}
    assert SourceTables.from_ingested(spark, f"{fresh_dir}/out/typed").reviews().count() == 0
