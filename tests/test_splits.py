import pytest

from dealcast.jobs.splits import approx_chronological_split, chronological_split
from dealcast.operators.splits import with_chronological_index, split_chronologically
from tests.helpers import simulate_cluster, day, make_df, sorted_rows

ORDER = ["time", "id"]


@pytest.mark.parametrize(
    "n_rows, sizes",
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (7, (4, 1, 2)), (6604, (3962, 1321, 1321))],
)
def test_split_sizes(spark, n_rows, sizes):
    split = split_chronologically(
        spark.range(n_rows).selectExpr("id", "-id DIV 3 AS time"), ORDER
    )
    assert (split.n_train, split.n_validation, split.n_test) == sizes
    assert (split.train.count(), split.validation.count(), split.test.count()) == sizes


@pytest.mark.parametrize("slice_rows", [2, 1_000])
def test_split_breaks_ties_by_id_and_sorts_null_timestamps_last(spark, slice_rows):
    times = [None] * 5 + [day(2)] * 10 + [day(1)] * 5
    df = make_df(spark, "id int, time timestamp_ntz", *enumerate(times))
    expected_ids = [*range(15, 20), *range(5, 15), *range(5)]
    expected_splits = ["train"] * 12 + ["validation"] * 4 + ["test"] * 4
    with simulate_cluster(spark, slice_rows):
        indexed_df = with_chronological_index(df, ORDER).select(
            "row_index", "id", "split_name"
        )
        assert sorted_rows(indexed_df) == list(
            zip(range(20), expected_ids, expected_splits)
        )
        assignments_df = df.select("id", split_chronologically(df, ORDER).name)
        assert sorted_rows(assignments_df) == sorted(zip(expected_ids, expected_splits))


def test_rejects_non_ascending_split_fractions(spark):
    with pytest.raises(ValueError, match="ascend"):
        split_chronologically(
            make_df(spark, "id int, time int", (1, 1)), ORDER, (0.8, 0.6)
        )


def test_each_split_partition_can_be_read_independently(spark, small_dir, tmp_path):
    sizes = (
        chronological_split(spark, small_dir, str(tmp_path))
        .groupBy("split_name")
        .count()
    )
    for name, size in sizes.collect():
        assert (
            spark.read.parquet(f"{tmp_path}/splits/split_name={name}").count() == size
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_split_stays_within_error_bound(spark, request, tables):
    pdf = (
        approx_chronological_split(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    times = pdf.created_date
    for column, quantile in (("validation_from", 0.6), ("test_from", 0.8)):
        (cutoff,) = pdf[column].unique()
        assert (times == cutoff).any()
        assert (times < cutoff).mean() <= quantile + 0.001 and (
            times <= cutoff
        ).mean() >= quantile - 0.001
    assert ((pdf.split_name == "train") == (times < pdf.validation_from)).all()
    assert ((pdf.split_name == "test") == (times >= pdf.test_from)).all()
