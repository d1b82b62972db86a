"""Properties: distributed numbering equals a sort, results do not depend on partitioning."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from timeledger.operators import distribute
from timeledger.operators.distribute import broadcast_if_small, with_row_numbers
from timeledger.plans import reports as R
from tests.builders import categories_df, events_df, links_df


def test_row_numbers_match_a_plain_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, "a", "b", "B", "é", ""]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(13)
    got = [(r["rank"], r["id"]) for r in
           with_row_numbers(df, [F.col("k").asc_nulls_first(), F.col("v"), F.col("id")], "rank", start=10).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode("utf-8"), r[1], r[2]))
    assert got == [(i + 11, r[2]) for i, r in enumerate(expected)]


def test_row_numbers_of_nothing(spark):
    df = spark.createDataFrame([], "k string")
    assert with_row_numbers(df, [F.col("k")], "rank").count() == 0


def test_broadcast_only_under_the_bound(spark):
    df = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(df, 10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(df, 9)._jdf.queryExecution().logical()).lower()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2000), st.integers(-5, 400), st.booleans(),
                          st.lists(st.integers(1, 5), max_size=4)), min_size=1, max_size=25),
       st.integers(1, 7))
def test_overview_is_independent_of_partitioning(spark, rows, parts):
    base = dt.datetime(2024, 3, 30, 20)
    names = ["[PROJECT] A", "[PROJECT] B", "[ACTIVITY] x", "Both [project] [activity]", "plain"]
    events = events_df(spark, [
        dict(event_id=f"e{i}", user_email=f"u{u}@example.com", user_name=None if u == 0 else "N",
             start=base + dt.timedelta(minutes=m), end=base + dt.timedelta(minutes=m + d), is_deleted=dele)
        for i, (u, m, d, dele, _) in enumerate(rows)])
    links = links_df(spark, [(f"e{i}", c) for i, (*_, cats) in enumerate(rows) for c in cats])
    cats = categories_df(spark, names)
    one = R.day_overview(events.coalesce(1), cats, links.coalesce(1), "Europe/Amsterdam").collect()
    many = R.day_overview(events.repartition(parts), cats, links.repartition(parts), "Europe/Amsterdam").collect()
    assert one == many


def test_a_frequent_key_is_joined_where_its_rows_are(spark, monkeypatch):
    monkeypatch.setattr(distribute, "FREQUENT_KEYS", 1)
    rows = spark.range(0, 4000, 1, 4).selectExpr("if(id % 4 = 0, concat('k', id % 100), 'common') word", "id")
    lookup = spark.createDataFrame([("common", 1), ("k0", 2), ("k4", 3), ("unused", 4)], "word string, n int")
    broadcast_below = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = distribute.join_skewed(rows, lookup, "word", 2)
        in_one_task = joined.where("word = 'common'").selectExpr("spark_partition_id() p").groupBy("p").count().agg({"count": "max"}).first()[0]
        assert in_one_task == 750
        assert sorted(joined.collect()) == sorted(rows.join(lookup, "word").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_below)
