"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("business_lines", "review_lines", "rating_lines", "user_profiles", "user_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 5)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the SQL rows as a multiset, else a description."""
    cols, expected = duckdb_rows(folder, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got == want:
        return None
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return (
        f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
        f"missing {missing}; extra {extra}"
    )
