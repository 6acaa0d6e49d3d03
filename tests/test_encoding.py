import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealcast.errors import FeatureError
from dealcast.jobs import preprocessing
from dealcast.models.encoding import Encoding, fit_encoding
from dealcast.operators import statistics
from dealcast.schema import FeatureRoles
from tests import brute_force
from tests.helpers import (
    simulate_cluster,
    copy_sources,
    make_df,
    read_source,
    cast_columns_to_string,
)


def collect_vectors(df, encoding):
    return [vector for (vector,) in df.select(encoding.vector).collect()]


def test_numeric_scaling_uses_interpolated_median_and_population_stddev(spark):
    df = make_df(spark, "x double", (1.0,), (2.0,), (3.0,), (10.0,), (math.nan,))
    (scaling,) = fit_encoding(df, FeatureRoles(("x",), ()), 5).numeric
    fitted = (
        scaling.n_missing,
        scaling.fill_value,
        scaling.mean_value,
        scaling.scale_value,
    )
    assert fitted == pytest.approx((1, 2.5, 3.7, 3.218695))


def test_categorical_encoding_imputes_smallest_mode_and_zeroes_unseen_values(spark):
    df = make_df(
        spark, "c string", *((value,) for value in ["b", "a", "b", "a", "c", None])
    )
    encoding = fit_encoding(df, FeatureRoles((), ("c",)), 6)
    vectors = collect_vectors(
        make_df(spark, "c string", (None,), ("c",), ("z",)), encoding
    )
    assert vectors == [[1, 0, 0], [0, 0, 1], [0, 0, 0]]


def test_encoding_drops_all_null_features_and_round_trips(spark, tmp_path):
    levels = ["", 'it\'s "odd"\\', "\uffff", "\U0001f600"]
    df = make_df(
        spark,
        "empty double, constant double, flag boolean, blank string, text string",
        *((None, 0.1, i > 1, None, level) for i, level in enumerate(levels)),
    )
    encoding = fit_encoding(
        df, FeatureRoles(("empty", "constant", "flag"), ("blank", "text")), 4
    )
    assert encoding.terms == [
        "constant",
        "flag",
        *(f"text={level}" for level in levels),
    ]
    assert collect_vectors(df, encoding)[3] == [0, 1, 0, 0, 0, 1]

    encoding.save(spark, f"{tmp_path}/encoding.json")
    reloaded = Encoding.load(spark, f"{tmp_path}/encoding.json")
    assert reloaded == encoding and collect_vectors(df, reloaded) == collect_vectors(
        df, encoding
    )


@pytest.fixture(scope="module")
def hard_columns():
    rng, size = np.random.default_rng(3), 40_000
    return {
        "long_tail": rng.lognormal(0, 3, size),
        "far_from_zero": 1e9 + rng.normal(0, 1, size),
        "two_equal_halves": rng.permutation(np.repeat([1.0, 5.0], size // 2)),
        "mostly_zero": np.where(rng.random(size) < 0.499, 0, rng.random(size)),
        "nearly_empty": np.where(np.arange(size) < 6, rng.random(size), np.nan),
    }


def assert_exact_summaries(spark, columns):
    table = pa.table(columns)
    df = spark.createDataFrame(table).repartition(5)
    summaries = statistics.summarize_numeric_columns(df, list(columns), table.num_rows)
    for name, values in columns.items():
        assert summaries[name].median == np.nanmedian(values)
        assert summaries[name].mean == pytest.approx(np.nanmean(values), rel=1e-11)
        assert summaries[name].variance == pytest.approx(np.nanvar(values), rel=1e-9)


def test_summaries_are_exact_with_sampling(spark, hard_columns):
    with simulate_cluster(spark, 500):
        assert_exact_summaries(spark, hard_columns)


def test_summaries_are_exact_with_biased_sample(spark, hard_columns, monkeypatch):
    def sample_large_values(df, **_):
        return df.filter(F.col("long_tail") > 100)

    monkeypatch.setattr(type(spark.range(1)), "sample", sample_large_values)
    assert_exact_summaries(spark, hard_columns)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_medians_are_within_rank_error(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    train = brute_force.slice_quintiles(brute_force.labelled_uploads(source_dir), 0, 4)
    medians = preprocessing.approx_feature_medians(spark, source_dir).collect()
    assert len(medians) == 26
    for feature, n_values, n_missing, median in medians:
        values = train[feature].to_numpy(float)
        values = values[np.isfinite(values)]
        assert (n_values, n_missing) == (len(values), len(train) - len(values))
        if n_values:
            max_side_count = max((values < median).sum(), (values > median).sum())
            assert median in values and max_side_count <= math.ceil(0.501 * n_values)
        else:
            assert median is None


def test_error_lists_all_missing_and_non_numeric_features(spark, small_dir, tmp_path):
    uploads = cast_columns_to_string(
        read_source(small_dir, "deal_uploads"), "amount", "emp_log"
    )
    source_dir = copy_sources(
        small_dir, tmp_path, deal_uploads=uploads.drop_columns("industry")
    )
    with pytest.raises(
        FeatureError, match="absent: industry; not numeric: amount, emp_log"
    ):
        preprocessing.fit_numeric_scaling(spark, source_dir)
