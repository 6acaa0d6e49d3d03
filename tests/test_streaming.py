"""Tests for streaming jobs with out-of-order rows, multiple micro-batches and failure recovery."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from dealcast.errors import FeatureError
from dealcast.schema import TABLES
from dealcast.sources.stored import StoredTable
from dealcast.streaming import activity, deals, ingest, results_sql, scoring
from dealcast.streaming.batches import (
    BATCH_BYTES_SETTING,
    process_available_batches,
    read_stream,
)
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    copy_sources,
    file_mtimes,
    read_source,
    sorted_rows,
    run_sql,
    settings,
    write_part,
)

UPDATES_TABLE = "crm_opportunity_updates"

# Maps each streaming job to the SQL for its expected result, followed by its streamed tables.
STREAMS = {
    ingest.stream_order_csv_ingest: (results_sql.TYPED_ORDERS_SQL, "crm_csv_lines"),
    deals.stream_opportunity_upserts: (results_sql.CURRENT_DEALS_SQL, UPDATES_TABLE),
    deals.stream_source_win_rates: (
        results_sql.CURRENT_SOURCE_WIN_RATES_SQL,
        UPDATES_TABLE,
    ),
    scoring.stream_monthly_model_metrics: (
        results_sql.MONTHLY_METRICS_SQL,
        "score_log",
    ),
    activity.stream_account_activity: (
        results_sql.ACCOUNT_ACTIVITY_SQL,
        "crm_contacts",
        "crm_orders",
    ),
    activity.stream_prior_orders: (
        results_sql.ALL_DEALS_PRIOR_ORDERS_SQL,
        "crm_opportunities",
        "crm_orders",
    ),
}

parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


def write_input_batch(source_dir, input_dir, streamed_tables, batch_index):
    """Write a quarter of each streamed table. Static tables are written in full with batch 0."""
    for table in TABLES:
        if table in streamed_tables:
            write_part(
                input_dir,
                table,
                read_source(source_dir, table)[batch_index::4],
                batch_index,
            )
        elif batch_index == 0:
            write_part(input_dir, table, read_source(source_dir, table))


@parametrize_streams
def test_stream_reads_single_file_tables(spark, small_dir, stream):
    assert_same_rows(stream(spark, small_dir), run_sql(STREAMS[stream][0], small_dir))


@parametrize_streams
def test_failure_after_write_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, stream
):
    sql, *streamed_tables = STREAMS[stream]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_input_batch(awkward_dir, input_dir, streamed_tables, 0)
    assert_same_rows(
        stream(spark, str(input_dir), str(output_dir)), run_sql(sql, input_dir)
    )

    original_add = StoredTable.add

    def add_then_fail(table, df, version):
        original_add(table, df, version)
        raise OSError("made-up failure before the batch is marked as done")

    write_input_batch(awkward_dir, input_dir, streamed_tables, 1)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StoredTable, "add", add_then_fail)
        stream(spark, str(input_dir), str(output_dir))

    write_input_batch(awkward_dir, input_dir, streamed_tables, 2)
    write_input_batch(awkward_dir, input_dir, streamed_tables, 3)
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        result = stream(spark, str(input_dir), str(output_dir))
    assert_same_rows(result, run_sql(sql, awkward_dir))
    assert len(list((output_dir / "checkpoint" / "commits").glob("[0-9]*"))) == 4


def test_micro_batches_enable_aqe_for_skew_joins(spark, small_dir, tmp_path):
    aqe_settings = []

    def record_aqe_setting(batch_df, version):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    process_available_batches(
        read_stream(spark, small_dir, "crm_orders"), str(tmp_path), record_aqe_setting
    )
    assert aqe_settings == ["true"]


def test_rejected_order_lines_are_quarantined_with_reason(spark, medium_dir, tmp_path):
    orders = ingest.stream_order_csv_ingest(spark, medium_dir, str(tmp_path))
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine").read()
    reasons = [
        reason for (reason,) in sorted_rows(quarantine.select("reason").distinct())
    ]
    assert reasons == ["more fields than names", "no created_date", "unclosed quote"]
    lines_sql = "FROM crm_csv_lines WHERE file_name = 'order.csv' AND line_text <> ''"
    assert (
        orders.count() + quarantine.count() == run_sql(lines_sql, medium_dir).num_rows
    )


def test_upload_scoring_reuses_saved_model(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_input_batch(awkward_dir, input_dir, ["deal_uploads"], 0)
    scoring.stream_upload_scoring(spark, str(input_dir), str(output_dir))
    model_mtimes = file_mtimes(output_dir / "run")
    for batch_index in (1, 2, 3):
        write_input_batch(awkward_dir, input_dir, ["deal_uploads"], batch_index)
    predictions = scoring.stream_upload_scoring(spark, str(input_dir), str(output_dir))
    actual = predictions.orderBy("row_id").toPandas()

    assert file_mtimes(output_dir / "run") == model_mtimes
    uploads = read_source(awkward_dir, "deal_uploads").to_pandas().sort_values("row_id")
    training_data = brute_force.slice_quintiles(
        brute_force.crm_features(awkward_dir), 0, 4
    )
    expected = brute_force.logistic_scores(training_data, uploads)
    assert actual.row_id.tolist() == uploads.row_id.tolist()
    np.testing.assert_allclose(actual.won_probability, expected, rtol=1e-6, atol=1e-9)
    assert (actual.predicted_class == (actual.won_probability >= 0.5)).all()

    incomplete_uploads = read_source(awkward_dir, "deal_uploads").drop_columns(
        ["amount", "industry"]
    )
    source_dir = copy_sources(
        awkward_dir, tmp_path / "lacking", deal_uploads=incomplete_uploads
    )
    with pytest.raises(FeatureError, match="absent: amount, industry"):
        scoring.stream_upload_scoring(spark, source_dir, str(output_dir))
