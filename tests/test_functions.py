import csv
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dealcast.functions import decisions, metrics, scalars
from dealcast.session import create_local_dataframe
from tests.brute_force import THRESHOLD_GRID
from tests.helpers import day


def apply(spark, function, types, rows):
    """Evaluate a column function on each tuple of arguments and return the results as a list."""
    names = [f"c{i}" for i in range(len(types))]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(names, types))
    df = create_local_dataframe(spark, (dict(zip(names, row)) for row in rows), schema)
    return df.select(function(*map(F.col, names))).toArrow()[0].to_pylist()


def apply_to_values(spark, function, dtype, values):
    return apply(spark, function, [dtype], [(value,) for value in values])


def test_outcome_requires_exact_stage_match(spark):
    stages = ["Closed Won", "Closed Lost", "closed won", "Closed Won ", None]
    assert apply_to_values(spark, scalars.outcome, "string", stages) == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_clipped_log_preserves_nulls(spark):
    values = apply_to_values(
        spark, scalars.clipped_log, "double", [-5.0, 0.0, None, math.e - 1]
    )
    assert values == [0, 0, None, pytest.approx(1)]


def test_offset_ratio_is_null_when_undefined(spark):
    rows = [(10.0, 4), (10.0, -1), (10.0, None), (None, 4), (0.0, 2**63 - 1)]
    ratios = apply(spark, scalars.offset_ratio, ["double", "bigint"], rows)
    assert ratios == [2, None, None, None, 0]


def test_elapsed_days_counts_full_24_hour_periods_ignoring_time_zone(spark):
    intervals = [
        (day(1 + 23 / 24), day(2 + 1 / 24)),
        (day(1), day(1 + 49 / 24)),
        (day(3), day(3 - 30 / 24)),
        (None, day(1)),
        (datetime(2023, 3, 11, 3), datetime(2023, 3, 12, 2, 30)),
    ]
    assert apply(spark, scalars.elapsed_days, ["timestamp_ntz"] * 2, intervals) == [
        0,
        2,
        0,
        None,
        0,
    ]


def test_week_starts_on_monday(spark):
    def weekday(timestamp):
        return scalars.calendar_parts(timestamp, "created")["created_dow"]

    assert apply_to_values(spark, weekday, "timestamp_ntz", [day(1), day(7)]) == [0, 6]


def test_to_cents_is_exact_for_whole_cents_and_preserves_fractional_cents(spark):
    amounts = [0.07, 1.15, -19.99, 0.001, None, math.nan, -math.inf]
    assert apply_to_values(spark, scalars.to_cents, "double", amounts) == [
        7,
        115,
        -1999,
        0.1,
        0,
        0,
        0,
    ]


def test_grid_threshold_matches_saved_thresholds_exactly(spark):
    thresholds = apply_to_values(
        spark, decisions.grid_threshold, "int", [0, 25, 30, 37]
    )
    assert thresholds == [
        0.2,
        0.45000000000000023,
        0.5000000000000002,
        0.5700000000000003,
    ]


def test_thresholds_reached_is_exact_at_grid_boundaries(spark):
    scores = [0.0, 0.5, 1.0, *THRESHOLD_GRID]
    scores += [
        math.nextafter(candidate, towards)
        for candidate in THRESHOLD_GRID
        for towards in (0, 1)
    ]
    expected = [
        sum(score >= candidate for candidate in THRESHOLD_GRID) for score in scores
    ]
    assert (
        apply_to_values(spark, decisions.thresholds_reached, "double", scores)
        == expected
    )


def test_score_equal_to_threshold_predicts_won(spark):
    def predict_label(score, threshold):
        return decisions.prediction_columns(score, threshold)["predicted_label"]

    labels = apply(
        spark, predict_label, ["double"] * 2, [(0.5, 0.5), (0.5, THRESHOLD_GRID[30])]
    )
    assert labels == ["Closed Won", "Closed Lost"]


def make_counts_df(spark, counts):
    record = dict(zip(metrics.CONFUSION_COLUMNS, counts))
    return create_local_dataframe(
        spark, [record], "tn bigint, fp bigint, fn bigint, tp bigint"
    )


# Confusion counts (tn, fp, fn, tp) and the expected accuracy, precision, recall, F1 and MCC.
@pytest.mark.parametrize(
    "counts, expected",
    [
        ((174, 217, 41, 889), (0.8047, 0.8038, 0.9559, 0.8733, 0.4958)),
        ((216, 175, 88, 842), (0.8009, 0.8279, 0.9054, 0.8649, 0.4965)),
        ((206, 185, 82, 848), (0.7979, 0.8209, 0.9118, 0.8640, 0.4850)),
        ((278, 113, 176, 754), (0.7812, 0.8697, 0.8108, 0.8392, 0.5015)),
        ((80, 311, 38, 892), (0.7358, 0.7415, 0.9591, 0.8364, 0.2621)),
        ((118, 273, 77, 853), (0.7350, 0.7575, 0.9172, 0.8298, 0.2818)),
        ((1, 0, 1, 0), (0.5, 0, 0, 0, 0)),
        ((3 * 10**12, 10**12, 10**12, 3 * 10**12), (0.75, 0.75, 0.75, 0.75, 0.5)),
    ],
)
def test_confusion_metrics_match_known_values(spark, counts, expected):
    names = ("accuracy", "precision_won", "recall_won", "f1_won", "mcc")
    metrics_df = make_counts_df(spark, counts).withColumns(metrics.confusion_metrics())
    assert (
        metrics_df.withColumns(metrics.round_metrics(*names)).select(*names).first()
        == expected
    )


def test_class_report_matches_known_values(spark):
    report_df = make_counts_df(spark, (174, 217, 41, 889)).select(
        metrics.class_report_rows()
    )
    assert report_df.withColumns(
        metrics.round_metrics(*metrics.REPORT_METRICS)
    ).collect() == [
        ("Closed Lost", 0.8093, 0.4450, 0.5743, 391),
        ("Closed Won", 0.8038, 0.9559, 0.8733, 930),
        ("accuracy", 0.8047, 0.8047, 0.8047, 1321),
        ("macro avg", 0.8065, 0.7005, 0.7238, 1321),
        ("weighted avg", 0.8054, 0.8047, 0.7848, 1321),
    ]


def test_round_metrics_rounds_half_to_even(spark):
    df = create_local_dataframe(spark, [{"x": 0.03125}, {"x": 0.09375}], "x double")
    assert df.withColumns(metrics.round_metrics("x")).collect() == [
        (0.0312,),
        (0.0938,),
    ]
