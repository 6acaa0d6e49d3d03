"""Audits of the CRM data that assess the reliability of its features."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.functions.scalars import from_cents, smoothed_rate, to_cents
from dealcast.operators.history import plan_history
from dealcast.operators.statistics import unpivot_categorical
from dealcast.plans.deals import DEAL_ORDER, account_profiles, owner_profiles
from dealcast.plans.outcomes import (
    WIN_HISTORIES,
    WinHistory,
    known_outcome_events,
    count_and_win_rate,
)
from dealcast.schema import TARGET
from dealcast.session import map_concurrently

ACCOUNT_SEGMENTS = ("account_type", "industry", "billing_state", "billing_country")
OWNER_SEGMENTS = ("owner_role", "owner_department")
SEGMENT_PRIOR_WEIGHT = 10


def compute_segment_win_rates(
    deals: DataFrame, accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute raw and smoothed win rates and won value per lead source, account and owner segment.

    Deals are pre-aggregated per account and per owner before joining the profiles, so each join
    key appears once regardless of skew.
    """
    metric_cols = ("n_deals", "n_won", "won_amount")
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    won = F.col(TARGET)
    won_amount = to_cents(F.when(won == 1, F.col("amount")))
    deal_metrics = deals.withColumns(
        {"n_deals": F.lit(1), "n_won": won, "won_amount": won_amount}
    )

    def aggregate_by(key: str) -> DataFrame:
        return deal_metrics.groupBy(key).agg(*sum_exprs)

    by_account = aggregate_by("account_id").join(
        account_profiles(accounts), "account_id", "left"
    )
    by_owner = aggregate_by("owner_id").join(owner_profiles(users), "owner_id", "left")
    segments = (
        unpivot_categorical(aggregate_by("lead_source"), ["lead_source"], *metric_cols),
        unpivot_categorical(by_account, ACCOUNT_SEGMENTS, *metric_cols),
        unpivot_categorical(by_owner, OWNER_SEGMENTS, *metric_cols),
    )
    prior = F.lit(count_and_win_rate(deals)[1]).cast("double")
    n_deals, n_won = F.col("n_deals"), F.col("n_won")
    return (
        reduce(DataFrame.unionByName, segments)
        .groupBy("feature", "category")
        .agg(*sum_exprs)
        .select(
            "feature",
            "category",
            n_deals,
            n_won,
            (n_won / n_deals).alias("win_rate"),
            smoothed_rate(n_won, n_deals, prior, SEGMENT_PRIOR_WEIGHT).alias(
                "smoothed_rate"
            ),
            from_cents(F.col("won_amount")).alias("won_amount"),
        )
    )


def audit_leakage(deals: DataFrame) -> DataFrame:
    """Count, per win history, the deal pairs that leak an outcome not yet known at the time.

    Any deal whose outcome was known was also created earlier. A deal's leaking pairs are therefore
    the difference of two running counts, which avoids a self-join.
    """
    audit = partial(_count_leaking_pairs, deals, deals.count())
    return reduce(
        DataFrame.union, map_concurrently(deals.sparkSession, audit, WIN_HISTORIES)
    )


def _count_leaking_pairs(
    deals: DataFrame, n_deals: int, history: WinHistory
) -> DataFrame:
    keyed_deals = deals.filter(F.col(history.key).isNotNull())
    deal_keys = keyed_deals.select(history.key, *DEAL_ORDER)
    events = known_outcome_events(keyed_deals, history.key, "known", "known_won")
    history_plan = plan_history(
        deal_keys, history.key, DEAL_ORDER, {"earlier": F.lit(1)}, events, 2 * n_deals
    )
    n_leaking = F.col("earlier") - F.col("known")
    return history_plan.attach(deal_keys).agg(
        F.lit(history.kind).alias("history_kind"),
        F.count("*").alias("n_deals"),
        F.zeroifnull(F.sum("earlier")).alias("n_pairs"),
        F.zeroifnull(F.sum(n_leaking)).alias("n_leaking_pairs"),
        F.count_if(n_leaking > 0).alias("n_affected_deals"),
        F.try_divide(F.sum(n_leaking), F.sum("earlier")).alias("leak_share"),
    )
