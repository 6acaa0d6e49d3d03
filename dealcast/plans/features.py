"""Build the feature table from six CRM tables: one row of 34 features per deal and converted lead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dealcast.operators.history import plan_history
from dealcast.operators.joins import filter_by_changed_keys
from dealcast.plans.activity import (
    account_events,
    add_prior_prefix,
    convert_cents_to_currency,
)
from dealcast.plans.deals import (
    account_profiles,
    closed_deals,
    labelled_deals,
    lead_features,
    owner_profiles,
    profile_features,
    size_and_calendar_features,
    with_earliest_lead,
    with_every_lead,
    with_owner_profile,
)
from dealcast.plans.outcomes import (
    ACCOUNT_HISTORY,
    OUTCOME_FEATURES,
    OWNER_HISTORY,
    SOURCE_HISTORY,
    count_and_prior,
    with_win_history,
    with_win_rates,
)
from dealcast.schema import FEATURES, TARGET
from dealcast.session import run_concurrently
from dealcast.sources.crm import CrmTables
from dealcast.sources.scratch import materialize

ROW_ORDER = ("created_date", "id", "lead_id")
ROW_ID_COLUMNS = ("id", "lead_id", "account_id", "owner_id", "created_date")
FEATURE_TABLE_COLUMNS = (*ROW_ID_COLUMNS, *FEATURES, TARGET)

# The only deal columns features may use. Stage, probability and closing fields leak the target.
_DEAL_COLUMNS = (
    "id",
    "account_id",
    "owner_id",
    "created_date",
    "amount",
    "lead_source",
    TARGET,
)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for stricter variants of the feature table.

    Attributes:
        earliest_lead_only: keep one row per deal. Otherwise a deal has a row per lead, and its
            later rows count the earlier ones as history.
        leak_free: compute win rates only from outcomes that were known at the time.
    """

    earliest_lead_only: bool = False
    leak_free: bool = False


def build_closed_deal_features(
    crm: CrmTables, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Build the labelled feature table from closed deals."""
    return _features(closed_deals(crm.opportunities), crm, options)


def build_all_deal_features(
    crm: CrmTables, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Build features for all deals in one pass. Open deals have a null target and never count as history."""
    return _features(labelled_deals(crm.opportunities), crm, options)


def refresh_features(
    stored_features: DataFrame,
    changed_deals: DataFrame,
    crm: CrmTables,
    initial_build: DataFrame,
) -> DataFrame:
    """Incrementally update the labelled feature table with the opportunities in ``changed_deals``.

    Only the closed ones among them are rebuilt. They are marked ``is_new`` unless overridden by
    ``initial_build``, which has one row per id; unchanged rows keep their stored flag. Win rates
    depend on every deal, so they are recomputed from the feature rows.
    """
    columns = (*FEATURE_TABLE_COLUMNS, "is_new")
    static_cols = [name for name in columns if name not in OUTCOME_FEATURES]
    rebuilt_rows = _rebuild_static_features(closed_deals(changed_deals), crm).join(
        initial_build, "id", "left"
    )
    unchanged_rows = stored_features.join(changed_deals.select("id"), "id", "left_anti")
    rows = unchanged_rows.select(*static_cols).union(rebuilt_rows.select(*static_cols))
    # A null id never matches in a join, so it counts as absent from the initial build.
    is_new = F.coalesce("is_new", F.lit(True)) | F.col("id").isNull()
    rows = materialize(rows.withColumn("is_new", is_new))
    return with_win_history(rows, ROW_ORDER).select(*columns)


def filter_open_deals(features: DataFrame) -> DataFrame:
    """Return the open deals from the output of :func:`build_all_deal_features`."""
    return features.filter(F.col(TARGET).isNull()).drop(TARGET)


def _features(deals: DataFrame, crm: CrmTables, options: FeatureOptions) -> DataFrame:
    rows = _build_base_rows(deals, crm, options)
    known = closed_deals(crm.opportunities) if options.leak_free else None
    return _with_all_features(rows, crm, known).select(*FEATURE_TABLE_COLUMNS)


def _build_base_rows(
    deals: DataFrame, crm: CrmTables, options: FeatureOptions
) -> DataFrame:
    """Join deals to leads and materialize the narrow result, which every history plan reads."""
    join_leads = with_earliest_lead if options.earliest_lead_only else with_every_lead
    return materialize(join_leads(deals.select(*_DEAL_COLUMNS), crm.leads))


def _with_all_features(
    rows: DataFrame, crm: CrmTables, known: DataFrame | None
) -> DataFrame:
    """Add all features, shuffling the rows once per key: by source, by owner and by account.

    Each profile join reuses the shuffle on its key, and contacts, orders and account outcomes
    share one shuffle. The account comes last because it widens the rows most.
    """
    n_rows, prior = count_and_prior(rows, known)
    source_plan, owner_plan, account_plan = run_concurrently(
        rows.sparkSession,
        lambda: SOURCE_HISTORY.plan(rows, ROW_ORDER, known, n_rows=n_rows),
        lambda: OWNER_HISTORY.plan(rows, ROW_ORDER, known, n_rows=n_rows),
        lambda: ACCOUNT_HISTORY.plan(
            rows, ROW_ORDER, known, events=_prior_activity_events(crm)
        ),
    )
    rows = source_plan.attach(rows)
    rows = owner_plan.attach(rows, owner_profiles(crm.users))
    rows = account_plan.attach(rows, account_profiles(crm.accounts))
    return _with_derived_features(with_win_rates(rows, prior))


def _rebuild_static_features(deals: DataFrame, crm: CrmTables) -> DataFrame:
    """Rebuild static features for the given deals, scanning leads, contacts and orders once each.

    The hot key detection passes then read only the rows related to these deals.
    """
    # Leave the ids unaggregated so that Spark can split a skewed deal's leads in the join.
    deal_ids = deals.select(F.col("id").alias("converted_opportunity_id"))
    leads = materialize(
        crm.leads.join(deal_ids, "converted_opportunity_id", "left_semi")
    )
    rows = _build_base_rows(deals, crm._replace(leads=leads), FeatureOptions())
    affected_events = filter_by_changed_keys(
        _prior_activity_events(crm), rows, "account_id"
    )
    observation = Observation()
    events = materialize(
        affected_events.observe(observation, F.count("*").alias("n_events"))
    )
    return _with_static_features(
        rows, crm, events, rows.count() + observation.get["n_events"]
    )


def _with_static_features(
    rows: DataFrame, crm: CrmTables, events: DataFrame, n_rows: int
) -> DataFrame:
    """Add the 28 features that do not depend on other deals. ``n_rows`` counts rows plus events."""
    activity_plan = plan_history(
        rows, "account_id", ROW_ORDER, events=events, n_rows=n_rows
    )
    return _with_derived_features(
        activity_plan.attach(
            with_owner_profile(rows, crm.users), account_profiles(crm.accounts)
        )
    )


def _prior_activity_events(crm: CrmTables) -> DataFrame:
    return add_prior_prefix(account_events(crm.contacts, crm.orders))


def _with_derived_features(joined_rows: DataFrame) -> DataFrame:
    derived_cols = {
        **profile_features(),
        **size_and_calendar_features(),
        **lead_features(),
    }
    return convert_cents_to_currency(joined_rows.withColumns(derived_cols))
