"""Test reports against hand-computed results on small synthetic tables."""

import pytest

from dealcast.jobs import audits, history, preprocessing, score_reports
from dealcast.schema import LOST, TABLES, WON
from tests.helpers import day, sorted_rows, write_source

DEAL_COLUMNS = (
    "id account_id owner_id lead_source stage_name amount created_date close_date"
)
SCORE_COLUMNS = "score_id model_name deal_id split_name target score"
UPLOAD_COLUMNS = "row_id target amount industry"


def records(columns, *rows, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in rows]


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    tables = {
        "crm_opportunities": records(
            DEAL_COLUMNS,
            (1, 10, 20, "Web", WON, 100.0, day(1), day(3)),
            (2, 10, 20, "Web", LOST, 50.0, day(3), day(2)),
            (3, 10, None, "Fair", WON, -30.0, day(4), None),
            (4, 99, 20, "Web", WON, None, day(5), day(6)),
            (5, None, 21, "Web", "Proposal", 70.0, day(2), day(9)),
        ),
        "crm_accounts": records("id industry", (10, "Mining"), (11, "Retail")),
        "crm_users": records("id role", (20, "Rep"), (21, "Rep")),
        "crm_leads": records(
            "id converted_opportunity_id", (1, 1), (2, 1), (3, None), (4, 77)
        ),
        "crm_contacts": records(
            "id account_id created_date is_primary",
            (1, 10, day(1), True),
            (1, 10, day(1), True),
            (2, 10, day(3), None),
            (3, None, day(1), True),
        ),
        "crm_orders": records(
            "id account_id created_date total_amount",
            (1, 10, day(2), 10.25),
            (2, 10, day(3), -0.5),
            (3, 99, day(1), None),
        ),
        "score_log": records(
            SCORE_COLUMNS,
            (1, "A", 1, "test", 1, 0.9),
            (2, "A", 2, "test", 0, 0.6),
            (3, "A", 3, "test", 1, 0.6),
            (4, "A", 4, "test", 0, 0.1),
            (5, "A", 5, "test", 2, 0.5),
            (6, "A", 6, "test", 1, -1.0),
            (7, "B", 1, "test", 1, 0.2),
            (8, "B", 3, "test", 1, 0.4),
            (9, "B", 1, "test", 1, 0.5),
            (10, "A", 7, "validation", 0, 0.2),
            (11, "A", 8, "validation", 1, 0.3),
            (12, "A", 9, "validation", 0, 0.4),
            (13, "A", 10, "validation", 1, 0.8),
            run_id=1,
        ),
        "deal_uploads": records(
            UPLOAD_COLUMNS,
            *(
                (i, i % 2, amount, industry)
                for i, (amount, industry) in enumerate(
                    [(1.0, "a"), (3.0, "a")] * 3
                    + [(None, "b"), (None, None), (3.0, "a"), (9.0, "c")]
                )
            ),
            created_date=day(1),
        ),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for table in TABLES:
        write_source(data_dir, table, tables.get(table, []))
    return str(data_dir)


def assert_rows(df, *expected):
    assert sorted_rows(df) == [pytest.approx(row) for row in expected]


def test_link_audit(spark, source_dir):
    assert_rows(
        audits.audit_crm_links(spark, source_dir),
        ("contact_account", 4, 1, 0, 3, 1, 1, 3),
        ("lead_opportunity", 4, 1, 1, 2, 1, 1, 2),
        ("opportunity_account", 5, 1, 1, 3, 1, 1, 3),
        ("opportunity_owner", 5, 1, 0, 4, 2, 1, 3),
        ("order_account", 3, 0, 1, 2, 1, 1, 2),
    )


def test_outcome_known_exactly_at_deal_creation_counts_as_leakage(spark, source_dir):
    assert_rows(
        audits.label_leakage_audit(spark, source_dir),
        ("account", 4, 3, 1, 1, 1 / 3),
        ("owner", 3, 3, 1, 1, 1 / 3),
        ("source", 4, 3, 1, 1, 1 / 3),
    )


def test_segment_win_rates_are_smoothed_towards_global_win_rate(spark, source_dir):
    segments = audits.segment_win_rates(spark, source_dir)
    assert_rows(
        segments.filter("feature IN ('industry', 'lead_source')"),
        ("industry", "Mining", 3, 2, 2 / 3, 9.5 / 13, 70.0),
        ("industry", None, 1, 1, 1.0, 8.5 / 11, 0.0),
        ("lead_source", "Fair", 1, 1, 1.0, 8.5 / 11, -30.0),
        ("lead_source", "Web", 3, 2, 2 / 3, 9.5 / 13, 100.0),
    )


def test_leak_free_win_rates_use_prior_from_first_two_deals(spark, source_dir):
    assert_rows(
        history.leak_free_win_rates(spark, source_dir),
        (1, 1, 0, 0.5, 0, 0.5, 0, 0.5),
        (2, 0, 0, 0.5, 0, 0.5, 0, 0.5),
        (3, 1, 2, 3.5 / 7, None, None, 0, 0.5),
        (4, 1, 0, 0.5, 2, 6 / 12, 2, 6 / 12),
    )


def test_running_activity(spark, source_dir):
    assert sorted_rows(history.running_account_activity(spark, source_dir)) == [
        (10, day(1), day(2), 2, 2, 0, 0.0),
        (10, day(2), day(3), 2, 2, 1, 10.25),
        (10, day(3), None, 3, 2, 2, 9.75),
        (99, day(1), None, 0, 0, 1, 0.0),
    ]


def test_curves_have_one_point_for_tied_scores(spark, source_dir):
    assert_rows(
        score_reports.roc_and_precision_curves(spark, source_dir),
        (1, "A", 1, 0.9, 1, 0, 0.5, 0.0, 1.0),
        (1, "A", 2, 0.6, 2, 1, 1.0, 0.5, 2 / 3),
        (1, "A", 3, 0.1, 2, 2, 1.0, 1.0, 0.5),
        (1, "B", 1, 0.5, 1, 0, 1 / 3, None, 1.0),
        (1, "B", 2, 0.4, 2, 0, 2 / 3, None, 1.0),
        (1, "B", 3, 0.2, 3, 0, 1.0, None, 1.0),
    )


def test_tied_scores_are_split_across_deciles_in_log_order(spark, source_dir):
    assert_rows(
        score_reports.score_decile_calibration(spark, source_dir).filter(
            "model_name = 'A'"
        ),
        (1, "A", 1, 1, 1, 0.9, 1.0, 2.0, 0.5),
        (1, "A", 3, 1, 0, 0.6, 0.0, 0.0, 0.5),
        (1, "A", 6, 1, 1, 0.6, 1.0, 2.0, 1.0),
        (1, "A", 8, 1, 0, 0.1, 0.0, 0.0, 1.0),
    )


def test_model_disagreement_uses_latest_scores_for_shared_deals(spark, source_dir):
    disagreement = score_reports.model_disagreement(spark, source_dir)
    assert_rows(disagreement, (1, "A", "B", 2, 1, 1, 0, 0, 1.0))


def test_isotonic_calibration_pools_adjacent_violators_and_interpolates(
    spark, source_dir
):
    calibrated = score_reports.calibrate_win_probabilities(spark, source_dir)
    assert_rows(
        calibrated.select("score_id", "calibrated_probability"),
        (1, 1.0),
        (2, 0.75),
        (3, 0.75),
        (4, 0.0),
        (5, 0.625),
        (7, None),
        (8, None),
        (9, None),
    )


def test_numeric_drift(spark, source_dir):
    drift = preprocessing.numeric_feature_drift(spark, source_dir)
    assert_rows(
        drift.filter("feature IN ('amount', 'emp_log')"),
        ("amount", 0.25, 0.0, 2.0, 6.0, 4.0, 0.5),
        ("emp_log", 1.0, 1.0, None, None, None, None),
    )


def test_category_drift(spark, source_dir):
    drift = preprocessing.category_drift(spark, source_dir)
    assert_rows(drift.filter("feature = 'industry'"), ("industry", 2, 1, 0.5, "c", 0.5))
