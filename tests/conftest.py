"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the odd
copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reviewlens.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="reviewlens-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "reviewlens-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def fresh_dir(scratch):
    """A new, empty folder for one test."""
    return tempfile.mkdtemp(dir=scratch)


def line_table(spark, files: dict[str, list[str]]):
    """A line table from {file name: lines}, with the byte offsets a line reader gives."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


def counted_lines(spark, files: dict[str, list[str]]):
    """A line table as ``line_table`` gives it, and a counter of the rows that jobs read from it."""
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    lines = line_table(spark, files)
    return spark.createDataFrame(lines.rdd.map(count), lines.schema), read
