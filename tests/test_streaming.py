"""Streaming jobs: stops, restarts and replays never lose or double rows.

Deliveries are made here from small made-up review lines, written as
line-table files into a landing folder in two rounds with a restart between.
"""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pyarrow.parquet as pq
from conftest import line_table
from pyspark.sql import functions as F

from reviewlens import streaming
from reviewlens.plans import details, integrity, places, ratings
from reviewlens.sources import validate_review_lines
from reviewlens.sources.business import scan_business
from reviewlens.sources.reviews import scan_reviews
from reviewlens.sources.tables import SourceTables
from reviewlens.streaming.tables import BatchTable, BucketTable

BUSINESS = ["b1^1 Elm St Stanford, CA^[Books]", "b2^2 Oak St Palo Alto, CA^[Food]", "b2^2 Oak St Palo Alto, CA^[Food]"]

DELIVERIES = {
    "review/2025-01-01/a.txt": ["r1^u1^b1^5", "r2^u2^b1^4", "r3^u1^b2^3", "", "r4^u3^b2^abc"],
    "review/2025-01-02/b.txt": ["review_id^user_id^business_id^stars", "r5^u2^b2^2", "r1^u1^b1^5"],
    "review/2025-01-03/c.txt": ["r2^u2^b1^1", "r6^u4^b3^4.5", "r7^u1^b1^ 3"],
    "review/2025-01-04/d.txt": ["r8^u2^b2^4", "r9^u9^b1^2^note", "r10^u1"],
}


def _land(spark, landing: str, names: list[str]) -> None:
    for name in names:
        i = sorted(DELIVERIES).index(name)
        line_table(spark, {name: DELIVERIES[name]}).coalesce(1).write.parquet(
            os.path.join(landing, f"delivery={i}-{os.path.basename(name)}")
        )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _all_lines(spark):
    return line_table(spark, DELIVERIES)


def test_jobs_survive_a_restart_between_deliveries(spark, fresh_dir):
    landing = os.path.join(fresh_dir, "landing")
    names = sorted(DELIVERIES)
    business = line_table(spark, {"business.txt": BUSINESS})
    starts = {
        "avg": lambda: streaming.start_avg_rating(
            spark, landing, f"{fresh_dir}/avg", f"{fresh_dir}/cp-avg", max_files_per_trigger=1, compact_every=2
        ),
        "latest": lambda: streaming.start_latest_reviews(
            spark, landing, f"{fresh_dir}/latest", f"{fresh_dir}/cp-latest", max_files_per_trigger=1, compact_every=3
        ),
        "quarantine": lambda: streaming.start_review_quarantine(spark, landing, f"{fresh_dir}/q", f"{fresh_dir}/cp-q", max_files_per_trigger=1),
        "top": lambda: streaming.start_top_rated(spark, landing, f"{fresh_dir}/top", f"{fresh_dir}/cp-top", k=2, max_files_per_trigger=1),
        "place": lambda: streaming.start_reviews_in_place(spark, business, landing, f"{fresh_dir}/place", f"{fresh_dir}/cp-place", max_files_per_trigger=1),
        "summary": lambda: streaming.start_place_rating_summary(
            spark, business, landing, f"{fresh_dir}/summary", f"{fresh_dir}/cp-summary",
            max_files_per_trigger=1, compact_every=2,
        ),
    }
    # The newer files arrive first and the older ones after a restart.
    _land(spark, landing, names[2:])
    for start in starts.values():
        start().awaitTermination()
    first_top = _rows(streaming.read_top_rated(spark, f"{fresh_dir}/top"))
    part = SourceTables(business_lines=business, review_lines=line_table(spark, {n: DELIVERIES[n] for n in names[2:]}))
    assert first_top == _rows(ratings.top_rated_businesses(part.reviews(), 2))

    _land(spark, landing, names[:2])
    for start in starts.values():
        start().awaitTermination()
    # A third run with nothing new changes nothing.
    for start in starts.values():
        start().awaitTermination()

    whole = SourceTables(business_lines=business, review_lines=_all_lines(spark))
    assert _rows(streaming.read_avg_rating(spark, f"{fresh_dir}/avg")) == _rows(ratings.avg_rating(whole.reviews()))
    assert _rows(streaming.read_avg_rating_quarantine(spark, f"{fresh_dir}/avg")) == _rows(validate_review_lines(whole.review_lines))
    assert _rows(streaming.read_latest_reviews(spark, f"{fresh_dir}/latest")) == _rows(integrity.dedupe_reviews(whole.reviews()))
    assert _rows(streaming.read_review_quarantine(spark, f"{fresh_dir}/q")) == _rows(validate_review_lines(whole.review_lines))
    assert _rows(streaming.read_top_rated(spark, f"{fresh_dir}/top")) == _rows(ratings.top_rated_businesses(whole.reviews(), 2))
    assert _rows(streaming.read_reviews_in_place(spark, f"{fresh_dir}/place")) == _rows(
        places.reviews_in_place(whole.business(), whole.reviews(), "Stanford")
    )
    assert _rows(streaming.read_place_rating_summary(spark, business, f"{fresh_dir}/summary")) == _rows(
        places.place_rating_summary(whole.business(), whole.reviews())
    )


def test_place_summary_sends_only_small_tables_to_every_task(spark, fresh_dir, monkeypatch):
    business = line_table(spark, {"business/1.txt": ["b1^1 Oak St Stanford, CA^[A]", "b2^2 Elm St Reno, NV^[A]"]})
    _land(spark, f"{fresh_dir}/landing", list(DELIVERIES))
    limits = []

    def noted(df, *, max_bytes):
        limits.append(max_bytes)
        return df

    monkeypatch.setattr(streaming.jobs, "broadcast_if_small", noted)
    streaming.start_place_rating_summary(
        spark, business, f"{fresh_dir}/landing", f"{fresh_dir}/out", f"{fresh_dir}/checkpoint"
    ).awaitTermination()
    assert limits == [1 << 20]
    reviews = scan_reviews(_all_lines(spark))
    assert _rows(streaming.read_place_rating_summary(spark, business, f"{fresh_dir}/out")) == _rows(
        places.place_rating_summary(scan_business(business), reviews)
    )


def test_ranking_keeps_its_totals_in_a_table(spark, fresh_dir):
    _land(spark, f"{fresh_dir}/landing", list(DELIVERIES))
    query = streaming.start_top_rated(
        spark, f"{fresh_dir}/landing", f"{fresh_dir}/top", f"{fresh_dir}/checkpoint", max_files_per_trigger=1, compact_every=2
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    want = ratings.top_rated_businesses(scan_reviews(_all_lines(spark)))
    assert _rows(streaming.read_top_rated(spark, f"{fresh_dir}/top")) == _rows(want)


def test_listing_history_takes_files_in_any_order(spark, fresh_dir):
    """Late files split versions, also a file of which a part comes later; stops lose nothing."""
    rng = random.Random(7)
    files = {
        f"business/2025-01-{day:02}.txt": [f"b{rng.randrange(6)}^{rng.choice('xy')}^[A]" for _ in range(9)]
        for day in range(1, 9)
    }
    lines = line_table(spark, files)
    landing, out = f"{fresh_dir}/landing", f"{fresh_dir}/out"
    slices = [(name, half) for name in files for half in (0, 1)]
    rng.shuffle(slices)
    for i, (name, half) in enumerate(slices):
        part = lines.filter((F.col("file") == name) & (F.floor("offset") % 2 == half))
        part.coalesce(1).write.parquet(f"{landing}/slice={i}")
        if i in (4, 11, len(slices) - 1):
            for _ in range(2):  # the second time with nothing new
                streaming.start_business_history(
                    spark, landing, out, f"{fresh_dir}/checkpoint", max_files_per_trigger=2, n_buckets=3
                ).awaitTermination()
            landed = spark.read.schema("file string, offset long, line string").parquet(landing)
            got = _rows(streaming.read_business_history(spark, out, 3).fillna(""))
            assert got == _rows(details.business_history(scan_business(landed)).fillna(""))


def test_a_batch_rewrites_the_buckets_of_its_keys_alone(spark, fresh_dir):
    table = BucketTable(spark, f"{fresh_dir}/t", "k string, n int", "k", 50)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, n int")
    add = lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("n").cast("int").alias("n"))
    assert table.update(rows(*[(f"k{i}", 1) for i in range(100)]), 0, add)
    for batch in (1, 2, 3):
        assert table.update(rows(("k7", 1), ("new", 1)), batch, add)
        assert not table.update(rows(("k7", 1)), batch, add)
        assert len(os.listdir(f"{fresh_dir}/t/batch_id={batch}/rows")) <= 4  # two buckets, _SUCCESS and its sum
    assert not table.update(rows(), 4, add)
    counts = dict(table.read().collect())
    assert (counts["k7"], counts["new"], counts["k8"], len(counts)) == (4, 3, 1, 101)
    # Replaced buckets go one batch later.
    assert not [n for n in os.listdir(f"{fresh_dir}/t/batch_id=1/rows") if n.startswith("bucket")]


def test_a_replayed_batch_is_written_once(spark, fresh_dir):
    table = BatchTable(spark, f"{fresh_dir}/t", streaming.jobs.RATING_PARTS_SCHEMA)
    batch = spark.createDataFrame([("b1", 4.0, 1)], streaming.jobs.RATING_PARTS_SCHEMA)
    assert table.append(batch, 0) is True
    assert table.append(batch, 0) is False
    assert table.read().count() == 1


def test_compaction_keeps_the_merged_rows_and_stores_each_once_per_digit(spark, fresh_dir):
    schema = streaming.jobs.RATING_PARTS_SCHEMA
    merge = streaming.jobs._merge_rating_parts
    table = BatchTable(spark, f"{fresh_dir}/t", schema)
    for i in range(11):
        table.append(spark.createDataFrame([("all", float(i), 1), (f"b{i}", 1.0, 1)], schema), i)
        if i == 7:  # stopped before the merge of this batch was finished, then replayed
            table.compact(merge, i, 2)
            assert table.compact(merge, i, 2) == []
        else:
            table.compact(merge, i, 2)
        want = [("all", float(sum(range(i + 1))), i + 1)] + [(f"b{j}", 1.0, 1) for j in range(i + 1)]
        assert _rows(merge(table.read())) == sorted(want)
    by_length = Counter(last - first + 1 for first, last in table.runs())
    assert by_length == {2: 5, 4: 2, 8: 1}
    # Batches 0 to 7, 8 and 9, and 10: three parts hold the row that all batches have.
    assert table.read().filter("business_id = 'all'").count() == 3


def test_text_deliveries_feed_the_review_jobs(spark, fresh_dir):
    from reviewlens.sources.lines import read_text_lines

    text = os.path.join(fresh_dir, "text")
    names = sorted(DELIVERIES)

    def deliver(batch):
        for name in batch:
            path = os.path.join(text, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write("\n".join(DELIVERIES[name]) + "\n")

    lines_dir = f"{fresh_dir}/lines"

    def run():
        streaming.start_text_deliveries(
            spark, text, lines_dir, f"{fresh_dir}/cp-text", root=text, max_files_per_trigger=1
        ).awaitTermination()
        streaming.start_latest_reviews(
            spark, lines_dir, f"{fresh_dir}/latest", f"{fresh_dir}/cp-latest"
        ).awaitTermination()

    deliver(names[:2])
    run()
    deliver(names[2:])
    run()
    run()
    landed = spark.read.parquet(lines_dir).select("file", "offset", "line")
    assert _rows(landed) == _rows(_all_lines(spark))
    assert _rows(read_text_lines(spark, text, root=text)) == _rows(_all_lines(spark))
    whole = SourceTables(business_lines=_all_lines(spark), review_lines=_all_lines(spark))
    assert _rows(streaming.read_latest_reviews(spark, f"{fresh_dir}/latest")) == _rows(
        integrity.dedupe_reviews(whole.reviews())
    )


def test_latest_reviews_are_stored_compactly_in_line_order(spark, fresh_dir):
    landing = f"{fresh_dir}/landing"
    # Made-up reviews, whose ids are in another order than their lines.
    lines = [f"r{(i * 37) % 101}^u{i}^b{i % 7}^4" for i in range(101)]
    line_table(spark, {"a.txt": lines[:50], "b.txt": lines[50:]}).coalesce(1).write.parquet(f"{landing}/delivery=1")
    streaming.start_latest_reviews(spark, landing, f"{fresh_dir}/out", f"{fresh_dir}/cp").awaitTermination()
    files = glob.glob(f"{fresh_dir}/out/batches/*/*.parquet")
    assert files
    for path in files:
        file = pq.ParquetFile(path)
        places = [(r["file"], r["offset"]) for r in file.read().to_pylist()]
        assert places == sorted(places)
        assert not places or file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert streaming.read_latest_reviews(spark, f"{fresh_dir}/out").count() == 101
