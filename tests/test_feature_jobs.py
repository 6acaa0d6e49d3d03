import json
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from dealcast.errors import InputError
from dealcast.jobs import features, features_sql, history, history_sql
from dealcast.plans.features import FeatureOptions
from dealcast.schema import FEATURES
from tests.helpers import (
    assert_same_rows,
    copy_sources,
    file_mtimes,
    read_source,
    sorted_rows,
    run_sql,
)


def nullify_created_date(table):
    column_index = table.schema.get_field_index("created_date")
    return table.set_column(
        column_index, "created_date", pa.nulls(len(table), pa.timestamp("us"))
    )


def test_rerun_is_idempotent_regardless_of_input_order(spark, small_dir, tmp_path):
    output_dir = tmp_path / "output"
    first_run_rows = sorted_rows(
        features.build_deal_features(spark, small_dir, str(output_dir))
    )
    (output_dir / "notes.txt").write_text("not the job's own")
    reversed_tables = {
        table: read_source(small_dir, table)[::-1]
        for table in ("crm_opportunities", "crm_orders")
    }
    features.build_deal_features(
        spark, copy_sources(small_dir, tmp_path, **reversed_tables), str(output_dir)
    )

    assert (
        sorted_rows(spark.read.parquet(f"{output_dir}/deal_features")) == first_run_rows
    )
    assert json.loads((output_dir / "deal_features.json").read_text())[
        "features"
    ] == list(FEATURES)
    assert (output_dir / "notes.txt").exists()


def test_missing_column_error_names_table_and_column(spark, small_dir, tmp_path):
    users = read_source(small_dir, "crm_users").drop_columns("hire_date")
    with pytest.raises(InputError, match="crm_users lacks the column.* hire_date"):
        features.build_deal_features(
            spark, copy_sources(small_dir, tmp_path, crm_users=users)
        )


def test_missing_table_error_names_table(spark, tmp_path):
    with pytest.raises(InputError, match="crm_opportunities is absent"):
        features.build_deal_features(spark, str(tmp_path))


@pytest.mark.parametrize("table", ["crm_opportunities", "crm_contacts", "crm_orders"])
def test_rejects_null_created_date(spark, small_dir, tmp_path, table):
    overrides = {table: nullify_created_date(read_source(small_dir, table))}
    with pytest.raises(InputError, match=f"created_date.* in {table}$"):
        features.build_deal_features(
            spark, copy_sources(small_dir, tmp_path, **overrides)
        )


def test_strict_options_yield_one_row_per_deal_with_leak_free_win_rates(
    spark, awkward_dir
):
    options = FeatureOptions(earliest_lead_only=True, leak_free=True)
    features_df = features.build_deal_features(spark, awkward_dir, options=options)
    leads = run_sql(features_sql.EARLIEST_LEAD_SQL, awkward_dir).drop_columns("n_leads")
    for expected in (
        leads,
        run_sql(history_sql.LEAK_FREE_WIN_RATES_SQL, awkward_dir),
        run_sql(history_sql.PRIOR_ORDERS_SQL, awkward_dir),
        run_sql(features_sql.ENRICHED_CLOSED_DEALS_SQL, awkward_dir),
    ):
        assert_same_rows(features_df.select(*expected.column_names), expected)


def test_snapshot_rerun_overwrites_only_its_partition(spark, small_dir, tmp_path):
    output_dir = tmp_path / "output"
    quarter = date(2023, 7, 1)
    n_rows = history.account_quarter_snapshots(
        spark, small_dir, str(output_dir)
    ).count()
    other_partition_mtimes = {
        path: mtime
        for path, mtime in file_mtimes(output_dir).items()
        if "snapshot_date=" in path and str(quarter) not in path
    }
    empty_orders = read_source(small_dir, "crm_orders").filter(pc.scalar(False))
    source_dir = copy_sources(small_dir, tmp_path, crm_orders=empty_orders)
    rerun_df = history.account_quarter_snapshots(
        spark, source_dir, str(output_dir), quarter, quarter
    )

    assert (
        other_partition_mtimes
        and other_partition_mtimes.items() <= file_mtimes(output_dir).items()
    )
    assert rerun_df.count() == n_rows
    order_counts_df = rerun_df.groupBy("snapshot_date").agg(F.sum("order_count"))
    assert [
        day.date() for day, count in sorted_rows(order_counts_df) if count == 0
    ] == [quarter]


def test_snapshot_start_must_be_first_day_of_quarter(spark, small_dir):
    with pytest.raises(ValueError, match="first day of a quarter"):
        history.account_quarter_snapshots(spark, small_dir, first=date(2023, 2, 1))
