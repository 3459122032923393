"""Every batch report equals its DuckDB statement on the sample folders.

The sf0.01 folder has realistic dirt (blank and header lines, bad stars,
re-delivered and corrected reviews, conflicting business lines); the odd
folder adds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from conftest import data_folder
from oracle import diff

from reviewlens import jobs
from reviewlens.plans import report_sql

REPORTS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(report_sql)
    if name.endswith("_SQL") and not name.startswith("STREAMING_")
)


def test_every_statement_has_a_job():
    assert REPORTS and all(hasattr(jobs, name) for name in REPORTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, report, folder):
    path = data_folder(folder)
    result = getattr(jobs, report)(spark, path)
    problem = diff(result, path, getattr(report_sql, f"{report.upper()}_SQL"))
    assert problem is None, problem
