"""Operators on small made-up tables, including the paths that large inputs take."""

from __future__ import annotations

import pytest
from conftest import data_folder, line_table
from pyspark.sql import functions as F

from reviewlens.operators import (
    anti_join,
    broadcast_if_small,
    having_count,
    latest_per_key,
    mean_by_key,
    one_row_per_key,
    rank_all,
    semi_join,
    top_k,
    top_k_per_group,
    union_tagged,
)
from reviewlens.plans import places, quality
from reviewlens.sources import sinks
from reviewlens.sources.tables import SourceTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_semi_and_anti_join_give_the_same_rows_broadcast_or_shuffled(spark):
    t = SourceTables.from_folder(spark, data_folder("sf0.01"))
    reviews, business = t.reviews(), t.business()
    ids = places.place_business_ids(business, "Stanford")
    small = _rows(semi_join(reviews, ids, "business_id"))
    big = _rows(semi_join(reviews, ids, "business_id", max_broadcast_rows=0))
    assert small == big and len(small) > 0
    assert _rows(anti_join(reviews, business, "business_id")) == _rows(
        anti_join(reviews, business, "business_id", max_broadcast_bytes=0)
    )


def test_broadcast_only_when_measured_small(spark):
    df = spark.range(100)
    assert "broadcast" in broadcast_if_small(df, max_rows=100)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(df, max_rows=99)._jdf.queryExecution().analyzed().toString().lower()


def test_rank_all_over_many_partitions_matches_a_sort(spark):
    # Made-up scores with many ties, spread over many partitions.
    df = spark.range(0, 5000, numPartitions=13).select(
        F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("key"),
        ((F.col("id") % 17) / 4).cast("float").alias("score"),
    )
    order = [F.desc("score"), F.asc("key")]
    ranked = {r.key: r["rank"] for r in rank_all(df, order).collect()}
    expected = [r.key for r in df.orderBy(*order).collect()]
    assert [k for k, _ in sorted(ranked.items(), key=lambda kv: kv[1])] == expected
    assert sorted(ranked.values()) == list(range(1, 5001))


def test_top_k_and_per_group_top_k(spark):
    # Made-up scores with a tie and a null.
    df = spark.createDataFrame(
        [("a", "x", 3.0), ("a", "y", 3.0), ("a", "z", 1.0), ("b", "x", 2.0), ("c", "q", None)],
        "g string, key string, score double",
    )
    order = [F.desc("score"), F.asc("key")]
    assert [(r.key, r["rank"]) for r in top_k(df, order, 2).orderBy("rank").collect()] == [("x", 1), ("y", 2)]
    assert top_k(df, order, 0).count() == 0
    per_group = _rows(top_k_per_group(df, "g", order, 1).select("g", "key", "rank"))
    assert per_group == [("a", "x", 1), ("b", "x", 1), ("c", "q", 1)]


def test_aggregates(spark):
    # Made-up business rows: one id with conflicting lines in two files.
    df = spark.createDataFrame(
        [("b1", "A St", "[Z]", 4.5, "f1", 1), ("b1", "B St", "[Y]", 4.5, "f1", 9),
         ("b1", "B St", None, 5.0, "f2", 0), ("b2", "C St", "[X]", 3.0, "f1", 3)],
        "id string, addr string, cats string, v double, file string, offset long",
    )
    assert _rows(mean_by_key(df, "id", "v")) == [("b1", pytest.approx(4.6666665, abs=1e-6), 3), ("b2", 3.0, 1)]
    assert _rows(one_row_per_key(df, "id", ["addr", "cats"], count_name="n", variants_name="nv")) == [
        ("b1", "B St", "[Y]", 3, 3), ("b2", "C St", "[X]", 1, 1),
    ]
    latest = _rows(latest_per_key(df, "id", ["file", "offset"], ["addr"], count_name="n"))
    assert latest == [("b1", "B St", "f2", 0, 3), ("b2", "C St", "f1", 3, 1)]
    assert _rows(having_count(df, "id", 2)) == [("b1", 3)]
    tagged = union_tagged(df.select("id", "addr"), df.select("id", "v"))
    assert tagged.columns == ["id", "addr", "v"] and tagged.count() == 8


def test_sorted_text_output_spans_parallel_files_in_order(spark, fresh_dir):
    df = spark.range(0, 2000, numPartitions=7).select(F.format_string("%05d", "id").alias("k"))
    sinks.write_keys(df, "k", f"{fresh_dir}/out", ordered_by=["k"])
    import glob

    lines = []
    for path in sorted(glob.glob(f"{fresh_dir}/out/part-*")):
        with open(path, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert lines == [f"{i:05d}" for i in range(2000)]


def test_ingest_writes_typed_rows_and_quarantine_in_one_pass(spark, fresh_dir):
    # Made-up delivery with one bad line of each kind.
    tables = SourceTables(
        business_lines=line_table(spark, {"b.txt": ["business_id^full_address^categories", "b1^1 Elm St^[A]", "b2"]}),
        review_lines=line_table(spark, {"r.txt": ["r1^u1^b1^5", "", "r2^u1^b1^x", "r3^u2"]}),
    )
    out = quality.ingest(tables, f"{fresh_dir}/ingested")
    business = quality.read_ingested(spark, out["business"].rsplit("/", 1)[0], "business")
    assert _rows(business) == [("b.txt", 36, "b1", "1 Elm St", "[A]")]
    reviews = quality.read_ingested(spark, out["review"].rsplit("/", 1)[0], "review")
    assert [(r.review_id, r.rating) for r in reviews.collect()] == [("r1", 5.0)]
    bad = _rows(quality.read_quarantine(spark, out["review"].rsplit("/", 1)[0], "review"))
    assert [r[3] for r in bad] == ["blank", "bad_stars", "too_few_fields"]
    report = {r.file: (r.n_lines, r.n_valid) for r in spark.read.parquet(out["load_report"]).collect()}
    assert report == {"b.txt": (3, 1), "r.txt": (4, 1)}


def test_a_failed_write_leaves_no_output_and_no_staging(spark, fresh_dir):
    import os

    bad = spark.range(10).select((F.col("id") / F.lit(0)).cast("int").alias("x"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        sinks.write_table(bad, f"{fresh_dir}/out")
    assert os.listdir(fresh_dir) == []


def test_reports_read_the_same_from_ingested_tables(spark, fresh_dir):
    from reviewlens.plans import details, integrity, ratings

    raw = SourceTables.from_folder(spark, data_folder("odd"))
    quality.ingest(raw, f"{fresh_dir}/typed")
    typed = SourceTables.from_ingested(spark, f"{fresh_dir}/typed")
    assert typed.reviews().columns == raw.reviews().columns
    assert typed.business().columns == raw.business().columns
    for build in (
        lambda s: ratings.avg_rating(s.reviews()),
        lambda s: integrity.dedupe_reviews(s.reviews()),
        lambda s: details.top_rated_details(s.business(), s.reviews()),
        lambda s: places.reviews_in_place(s.business(), s.reviews()),
    ):
        assert _rows(build(typed)) == _rows(build(raw))


def test_load_report_from_an_ingest_equals_the_direct_report(spark, fresh_dir):
    raw = SourceTables.from_folder(spark, data_folder("odd"))
    out = quality.ingest(raw, f"{fresh_dir}/typed")
    direct = quality.ingest_file_report(raw.business_lines, raw.review_lines)
    assert _rows(spark.read.parquet(out["load_report"]).select(*direct.columns)) == _rows(direct)


def test_keyed_table_files_hold_disjoint_sorted_key_ranges(spark, fresh_dir):
    import glob

    import pyarrow.parquet as pq

    from reviewlens.plans import integrity

    reviews = SourceTables.from_folder(spark, data_folder("sf0.01")).reviews()
    target = f"{fresh_dir}/reviews_by_id"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_keyed_table(integrity.dedupe_reviews(reviews), ["review_id"], target)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for path in sorted(glob.glob(f"{target}/part-*.parquet")):
        ids = pq.read_table(path, columns=["review_id"]).column(0).to_pylist()
        if ids:
            assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
            ranges.append((ids[0].encode("utf-8"), ids[-1].encode("utf-8")))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(target).count() == integrity.dedupe_reviews(reviews).count()


def test_upserting_deliveries_one_by_one_equals_deduplicating_them_all(spark):
    from reviewlens.plans import integrity

    reviews = SourceTables.from_folder(spark, data_folder("odd")).reviews()
    files = sorted(r.file for r in reviews.select("file").distinct().collect())
    halves = [files[1::2], files[0::2]]  # older and newer files mixed in both parts
    table = integrity.dedupe_reviews(reviews.filter(F.col("file").isin(halves[0])))
    table = integrity.upsert_reviews(table, reviews.filter(F.col("file").isin(halves[1])))
    assert _rows(table) == _rows(integrity.dedupe_reviews(reviews))


def test_staging_folders_sit_next_to_their_target():
    from reviewlens.sources.storage import staging_path

    assert staging_path("/data/out/run").startswith("/data/out/_staging-run-")
    assert staging_path("hdfs://nn/out/run/").startswith("hdfs://nn/out/_staging-run-")
    assert staging_path("out").startswith("_staging-out-")
    assert "/" not in staging_path("out")
