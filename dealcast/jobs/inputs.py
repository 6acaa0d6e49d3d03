"""Input readers and dataset splits shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.operators.splits import Split, split_chronologically
from dealcast.plans.deals import closed_deals
from dealcast.plans.features import (
    ROW_ORDER,
    FeatureOptions,
    build_closed_deal_features,
)
from dealcast.plans.uploads import UPLOAD_ORDER, has_valid_label, require_features
from dealcast.schema import DEAL_ROLES, FEATURES, TARGET
from dealcast.sources.crm import CrmTables, read_crm_table
from dealcast.sources.scratch import materialize
from dealcast.sources.tables import read_as_stored, require_columns


def read_closed_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return closed_deals(read_crm_table(spark, source_dir, "crm_opportunities"))


def read_labelled_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read uploads whose target is 0 or 1. Raises if a feature column is missing or mistyped."""
    uploads = read_as_stored(spark, source_dir, "deal_uploads")
    require_columns(uploads, [*UPLOAD_ORDER, TARGET], "deal_uploads")
    require_features(uploads, DEAL_ROLES)
    return uploads.filter(has_valid_label()).select(
        *UPLOAD_ORDER, *FEATURES, F.col(TARGET).cast("int")
    )


def split_uploads(spark: SparkSession, source_dir: str) -> Split:
    """Split labelled uploads chronologically into ``refit`` (first 80%) and ``test`` (last 20%)."""
    return split_chronologically(read_labelled_uploads(spark, source_dir), UPLOAD_ORDER)


def split_crm_features(
    crm: CrmTables, options: FeatureOptions = FeatureOptions()
) -> Split:
    """Materialize the labelled feature table and split it chronologically."""
    return split_chronologically(
        materialize(build_closed_deal_features(crm, options)), ROW_ORDER
    )
