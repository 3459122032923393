"""Physical plan shapes: the joins, exchanges and aggregations each report should use."""

from __future__ import annotations

import pytest
from conftest import data_folder

from reviewlens import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def physical(spark, name, **kw):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return plan(getattr(jobs, name)(spark, data_folder("sf0.01"), **kw))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_place_reviews_use_a_broadcast_semi_join_without_shuffling_reviews(spark):
    p = physical(spark, "reviews_in_place")
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "SortMergeJoin" not in p


def test_top_rated_aggregates_partially_and_takes_top_k(spark):
    p = physical(spark, "top_rated_businesses")
    assert "TakeOrderedAndProject" in p
    assert p.count("HashAggregate") >= 2
    assert p.count("Exchange hashpartitioning") == 1


def test_top_rated_details_broadcasts_the_top_k(spark):
    p = physical(spark, "top_rated_details")
    assert "BroadcastHashJoin" in p


def test_per_category_top_k_limits_before_the_shuffle(spark):
    p = physical(spark, "top_rated_per_category")
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize(
    "name",
    ["avg_rating", "dedupe_businesses", "dedupe_reviews", "category_ratings", "reviews_in_place",
     "ingest_file_report", "place_rating_summary", "approx_distinct_reviewers"],
)
def test_no_python_in_batch_plans(spark, name):
    p = physical(spark, name)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize(
    "name, exchanges",
    [
        ("businesses_in_place", 0),
        ("top_rated_businesses", 1),
        ("top_rated_details", 2),
        ("reviews_in_place", 0),
    ],
)
def test_hash_exchanges_of_the_four_place_and_rating_reports(spark, name, exchanges):
    assert physical(spark, name).count("Exchange hashpartitioning") == exchanges


def test_a_hot_key_is_split_across_tasks_in_a_shuffle_join(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators.joins import semi_join

    # Made-up reviews: one business holds a third of all rows.
    n = 60000
    reviews = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("b%05d", F.col("id") % 5000)).alias("business_id"),
        F.col("id").alias("review_id"),
    )
    keys = spark.range(5000).select(F.format_string("b%05d", "id").alias("business_id")).union(
        spark.createDataFrame([("hot",)], "business_id string")
    )
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = semi_join(reviews, keys, "business_id", max_broadcast_rows=0, distinct_keys=False)
        assert joined.count() == n
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_listing_versions_are_joined_without_sending_them_to_every_task(spark):
    history = jobs.business_history(spark, data_folder("sf0.01"))
    history.collect()
    assert "SortMergeJoin" in plan(history)
