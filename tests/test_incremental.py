"""Tests for incremental jobs run repeatedly against the same output directory."""

from datetime import date

import pytest

from dealcast.jobs import incremental, incremental_sql
from dealcast.plans import features
from dealcast.sources import files
from dealcast.sources.stored import StoredTable
from tests.helpers import (
    assert_same_rows,
    copy_sources,
    day,
    file_mtimes,
    read_source,
    sorted_rows,
    run_sql,
    write_source,
)


@pytest.mark.parametrize(
    "job, table, keys, sql",
    [
        (
            incremental.merge_opportunity_updates,
            "opportunities",
            ("id",),
            incremental_sql.MERGED_OPPORTUNITIES_SQL,
        ),
        (
            incremental.refresh_deal_features,
            "deal_features",
            (),
            incremental_sql.REFRESHED_FEATURES_SQL,
        ),
    ],
    ids=["merge", "refresh"],
)
def test_handles_out_of_order_updates_reruns_and_failed_commits(
    spark, small_dir, tmp_path, monkeypatch, job, table, keys, sql
):
    updates = read_source(small_dir, "crm_opportunity_updates").sort_by("modified_at")
    half = len(updates) // 2
    newer_dir = copy_sources(
        small_dir, tmp_path / "newer", crm_opportunity_updates=updates[half:]
    )
    older_dir = copy_sources(
        small_dir, tmp_path / "older", crm_opportunity_updates=updates[:half]
    )
    output_dir = str(tmp_path / "output")
    stored_table = StoredTable(spark, f"{output_dir}/{table}", keys)
    job(spark, newer_dir, output_dir)
    rows_before_failure = sorted_rows(stored_table.read())

    def fail_write(*_):
        raise OSError("made-up failure just before a commit")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "write_text", fail_write)
        job(spark, older_dir, output_dir)
    assert sorted_rows(stored_table.read()) == rows_before_failure

    assert_same_rows(job(spark, older_dir, output_dir), run_sql(sql, small_dir))
    mtimes_before_rerun = file_mtimes(tmp_path / "output")
    assert_same_rows(job(spark, older_dir, output_dir), run_sql(sql, small_dir))
    assert file_mtimes(tmp_path / "output") == mtimes_before_rerun


def make_deal(deal_id, account_id, stage_name="Closed Won", **extra_fields):
    base_fields = {"id": deal_id, "account_id": account_id, "stage_name": stage_name}
    return base_fields | {"created_date": day(10), **extra_fields}


def update(update_id, *deal_args):
    return make_deal(*deal_args, update_id=update_id, modified_at=day(20 + update_id))


@pytest.fixture
def tiny_crm(tmp_path):
    """Write synthetic CRM tables whose deals include a duplicate ID, null ID and null account."""
    deals = [
        make_deal(1, 1),
        make_deal(2, 2),
        make_deal(3, 3),
        make_deal(3, 3),
        make_deal(None, 3),
        make_deal(4, None),
    ]
    orders = [
        {"id": 1, "account_id": account, "created_date": day(1), "total_amount": 5.0}
        for account in (1, 1, 2, 3, None)
    ]
    leads = [
        {"id": i, "converted_opportunity_id": deal_id}
        for i, deal_id in enumerate([1, 1, 2, 4, None])
    ]
    tables = {"crm_opportunities": deals, "crm_orders": orders, "crm_leads": leads}
    for table in (*tables, "crm_accounts", "crm_users", "crm_contacts"):
        write_source(tmp_path, table, tables.get(table, []))
    return tmp_path


def refresh(spark, source_dir, *updates):
    write_source(source_dir, "crm_opportunity_updates", updates)
    features_df = incremental.refresh_deal_features(
        spark, str(source_dir), f"{source_dir}/output"
    )
    return sorted_rows(
        features_df.select("id", "lead_id", "prior_order_count", "is_new")
    )


def test_refresh_processes_only_rows_related_to_closed_deals(
    spark, tiny_crm, monkeypatch
):
    original_with_leads = features.with_every_lead
    original_plan = features.plan_history
    counts = {}

    def spy_with_every_lead(deals, leads):
        counts["leads"] = leads.count()
        return original_with_leads(deals, leads)

    def spy_plan_history(*args, events, n_rows=None):
        counts.update(events=events.count(), n_rows=n_rows)
        return original_plan(*args, events=events, n_rows=n_rows)

    monkeypatch.setattr(features, "with_every_lead", spy_with_every_lead)
    monkeypatch.setattr(features, "plan_history", spy_plan_history)
    refresh(
        spark, tiny_crm, update(1, 1, 1, "Closed Lost"), update(2, 2, 2, "Proposal")
    )
    assert counts == {"leads": 2, "events": 2, "n_rows": 4}


def test_is_new_is_relative_to_initial_load_for_null_duplicate_and_reopened_deals(
    spark, tiny_crm
):
    first = [(1, 0, 2, False), (1, 1, 2, False)]
    middle = [(3, None, 1, False), (3, None, 1, False), (4, 3, 0, False)]
    last = [(5, None, 0, True), (None, None, 1, True)]
    assert refresh(spark, tiny_crm, update(1, 2, 2, "Proposal")) == [
        *first,
        *middle,
        last[1],
    ]
    rows_after_reclose = refresh(spark, tiny_crm, update(2, 2, 1), update(3, 5, None))
    assert rows_after_reclose == [*first, (2, 2, 2, False), *middle, *last]
    assert (
        refresh(spark, tiny_crm, update(4, 1, 1, "Closed Lost")) == rows_after_reclose
    )


def test_period_history_is_idempotent_and_independent_of_period_boundaries(
    spark, awkward_dir, tmp_path
):
    period_starts = [date(2000, 1, 1), date(2022, 5, 17), date(2023, 3, 12)]
    incremental.append_new_period_history(
        spark, awkward_dir, str(tmp_path), period_starts
    )
    mtimes_before_rerun = file_mtimes(tmp_path)
    history = incremental.append_new_period_history(
        spark, awkward_dir, str(tmp_path), period_starts
    )

    assert file_mtimes(tmp_path) == mtimes_before_rerun
    assert sorted_rows(history.select("load_no").distinct()) == [(2,), (3,), (4,)]
    expected = run_sql(incremental_sql.PERIOD_HISTORY_SQL, awkward_dir)
    assert_same_rows(history.drop("load_no"), expected.drop_columns("load_no"))
