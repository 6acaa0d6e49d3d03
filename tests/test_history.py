"""Tests for running totals and as-of totals, with and without slicing."""

import random

import pytest
from pyspark.sql import functions as F

from dealcast.operators.history import plan_history
from dealcast.operators.joins import join_children
from dealcast.operators.slices import MAX_SLICES, SLICE_COLUMN, plan_slices
from dealcast.plans import activity, outcomes
from dealcast.session import create_local_dataframe
from tests.helpers import simulate_cluster, assert_same_rows, day, make_df, sorted_rows


def test_prior_activity_counts_only_orders_strictly_before_deal(spark):
    orders = make_df(
        spark,
        "account_id string, created_date timestamp_ntz, total_amount double",
        ("A", day(5), 100.0),
        ("A", day(10), 50.0),
        ("A", day(10), 25.0),
        ("A", day(15), None),
        ("C", day(1), 7.0),
        (None, day(1), 9.0),
    )
    account_days = [("A", 1), ("A", 10), ("A", 11), ("A", 20), ("B", 10), (None, 10)]
    deals = make_df(
        spark,
        "id int, account_id string, created_date timestamp_ntz",
        *(
            (deal_id, account, day(time))
            for deal_id, (account, time) in enumerate(account_days)
        ),
    )
    totals = activity.with_prior_activity(deals, activity.order_events(orders))
    actual = (
        totals.orderBy("id").select("prior_order_count", "prior_order_value").collect()
    )
    assert actual == [(0, 0), (1, 100), (3, 175), (4, 175), (0, 0), (0, 0)]


def test_win_rates_exclude_current_deal_and_break_ties_by_id(spark):
    deals = make_df(
        spark,
        "id int, account_id string, created_date timestamp_ntz, target int",
        (5, "A", day(3), 0),
        (1, "A", day(1), 1),
        (2, "A", day(2), 0),
        (3, "B", day(2), 1),
        (4, "A", day(3), 1),
        (6, None, day(4), 0),
    )
    history = outcomes.ACCOUNT_HISTORY
    rates = outcomes.with_win_history(deals, histories=[history]).orderBy("id")
    expected = [(0, 0.5), (1, 3.5 / 6), (0, 0.5), (2, 0.5), (3, 0.5625), (None, None)]
    assert rates.select(history.opps, history.rate).collect() == expected


@pytest.mark.parametrize("slice_rows", [1, 3, 25, 10_000])
def test_totals_match_brute_force_for_any_slice_size(spark, slice_rows):
    rng = random.Random(slice_rows)

    def generate_record():
        key = rng.choice(["hot", "hot", "hot", None, "", f"k{rng.randrange(20)}"])
        return key, rng.choice([5, rng.randrange(10)]), rng.choice([None, 1, -2, 7])

    rows = [(row_id, *generate_record()) for row_id in range(150)]
    events = [generate_record() for _ in range(300)]
    rows_df = make_df(
        spark, "id int, key string, time int, own int", *rows
    ).repartition(3)
    events_df = make_df(spark, "key string, time int, of_events int", *events)
    profiles_df = make_df(
        spark, "key string, name string", ("hot", "Hot"), (None, "Nobody")
    )
    with simulate_cluster(spark, slice_rows):
        row_measures = {"of_rows": F.col("own")}
        history = plan_history(rows_df, "key", ["time", "id"], row_measures, events_df)
        result_df = history.attach(rows_df, profiles_df)
        actual = sorted_rows(
            result_df.select("id", "own", "of_rows", "of_events", "name")
        )

    assert actual == [
        (
            row_id,
            amount,
            sum(x or 0 for n, k, t, x in rows if k == key and (t, n) < (time, row_id)),
            sum(
                x or 0 for k, t, x in events if k == key and k is not None and t < time
            ),
            "Hot" if key == "hot" else None,
        )
        for row_id, key, time, amount in rows
    ]


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id < 30000, NULL, id) AS key", "0 AS time"
    )
    with simulate_cluster(spark, 1_000):
        slices = plan_slices(df, ["key"], ["time", "id"])
        slice_sizes = slices.assign(df).groupBy("key", SLICE_COLUMN).count()
        assert slice_sizes.agg(F.max("count")).first()[0] < 2_500
        assert slices.cuts.count() == 1


def test_slice_boundary_count_is_capped_regardless_of_slice_size(spark):
    df = spark.range(6 * MAX_SLICES).selectExpr("id", "id < 0 AS key")
    with simulate_cluster(spark, 1):
        slices = plan_slices(df, ["key"], ["id"])
        indexed_df = slices.running_totals(df, {"place": F.lit(1)})
        assert slices.most_cuts <= MAX_SLICES
        assert indexed_df.filter(F.col("place") != F.col("id")).count() == 0


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_join_children_matches_left_join_on_skewed_keys(spark, slice_rows):
    parents = make_df(
        spark, "id int, name string", (1, "many"), (2, "one"), (3, "none")
    )
    child_rows = [(1, child) for child in range(70)] + [(2, 70), (9, 71), (None, 72)]
    children = make_df(spark, "id int, child int", *child_rows)
    with simulate_cluster(spark, slice_rows):
        joined = join_children(parents, children, "id", "child")
        assert_same_rows(joined, parents.join(children, "id", "left"))


def test_empty_input_returns_empty_totals(spark):
    df = create_local_dataframe(spark, [], "key int, time int")
    totals = plan_history(df, "key", ["time"], {"earlier": F.lit(1)}).attach(df)
    assert totals.columns == ["key", "time", "earlier"] and totals.isEmpty()
