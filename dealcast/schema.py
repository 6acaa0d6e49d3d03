"""Shared definitions: deal stages, source table schemas, features and model names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# The two stages with a known outcome. These must match the CRM values exactly.
WON = "Closed Won"
LOST = "Closed Lost"

TARGET = "target"
PROBABILITY = "won_probability"

# Deal columns that are overwritten by an update.
DEAL_ATTRIBUTES = {
    "account_id": "bigint",
    "owner_id": "bigint",
    "amount": "double",
    "lead_source": "string",
    "stage_name": "string",
    "created_date": "timestamp_ntz",
    "close_date": "timestamp_ntz",
}

# The 34 model inputs, in feature table column order. String features are categorical.
FEATURE_TYPES = {
    "amount": "double",
    "amount_log": "double",
    "lead_source": "string",
    "owner_role": "string",
    "owner_department": "string",
    "account_type": "string",
    "industry": "string",
    "created_year": "int",
    "created_month": "int",
    "created_quarter": "int",
    "created_dow": "int",
    "annual_revenue": "double",
    "revenue_log": "double",
    "employee_count": "bigint",
    "emp_log": "double",
    "account_active": "int",
    "billing_state": "string",
    "billing_country": "string",
    "owner_active": "int",
    "owner_tenure_days": "bigint",
    "lead_source_from_lead": "string",
    "lead_age_days": "bigint",
    "prior_contact_count": "bigint",
    "prior_primary_contact_count": "bigint",
    "prior_order_count": "bigint",
    "prior_order_value": "double",
    "prior_account_opps": "bigint",
    "prior_account_win_rate": "double",
    "prior_owner_opps": "bigint",
    "prior_owner_win_rate": "double",
    "prior_source_opps": "bigint",
    "prior_source_win_rate": "double",
    "amount_revenue_ratio": "double",
    "amount_per_employee": "double",
}
FEATURES = tuple(FEATURE_TYPES)

# The declared schema of each source table.
TABLES = {
    "crm_opportunities": {
        "id": "bigint",
        **DEAL_ATTRIBUTES,
        "probability": "double",
        "days_to_close": "bigint",
        "description": "string",
    },
    "crm_accounts": {
        "id": "bigint",
        "name": "string",
        "type": "string",
        "industry": "string",
        "annual_revenue": "double",
        "employee_count": "bigint",
        "billing_state": "string",
        "billing_country": "string",
        "is_active": "boolean",
    },
    "crm_users": {
        "id": "bigint",
        "role": "string",
        "department": "string",
        "is_active": "boolean",
        "hire_date": "timestamp_ntz",
    },
    "crm_leads": {
        "id": "bigint",
        "converted_opportunity_id": "bigint",
        "lead_source": "string",
        "status": "string",
        "created_date": "timestamp_ntz",
    },
    "crm_contacts": {
        "id": "bigint",
        "account_id": "bigint",
        "created_date": "timestamp_ntz",
        "is_primary": "boolean",
        "title": "string",
    },
    "crm_orders": {
        "id": "bigint",
        "account_id": "bigint",
        "created_date": "timestamp_ntz",
        "total_amount": "double",
        "po_number": "string",
    },
    "crm_opportunity_updates": {
        "update_id": "bigint",
        "id": "bigint",
        **DEAL_ATTRIBUTES,
        "modified_at": "timestamp_ntz",
    },
    "crm_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "header_text": "string",
        "line_text": "string",
    },
    "deal_uploads": {
        "row_id": "bigint",
        "upload_id": "bigint",
        "id": "bigint",
        "account_id": "bigint",
        "owner_id": "bigint",
        "created_date": "timestamp_ntz",
        **FEATURE_TYPES,
        TARGET: "int",
    },
    "score_log": {
        "score_id": "bigint",
        "run_id": "bigint",
        "model_name": "string",
        "deal_id": "bigint",
        "split_name": "string",
        "created_date": "timestamp_ntz",
        "lead_source": "string",
        "amount": "double",
        TARGET: "int",
        "score": "double",
    },
    "run_manifests": {"run_id": "bigint", "body": "string"},
}

# ID columns are only compared and sorted, so a CRM may supply them as strings.
ID_COLUMNS = ("id", "account_id", "owner_id", "converted_opportunity_id")

# The six classifiers in training order, which is also the final leaderboard tiebreaker.
LOGISTIC_REGRESSION = "Logistic Regression"
DECISION_TREE = "Decision Tree"
KNN = "KNN"
NAIVE_BAYES = "Naive Bayes"
RANDOM_FOREST = "Random Forest"
GRADIENT_BOOSTING = "Gradient Boosting"
MODEL_NAMES = (
    LOGISTIC_REGRESSION,
    DECISION_TREE,
    KNN,
    NAIVE_BAYES,
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
)

SEED = 42
PREVIEW_ROWS = 100


@dataclass(frozen=True)
class FeatureRoles:
    """The names of a model's numeric and categorical feature columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def without(self, features: Iterable[str]) -> FeatureRoles:
        excluded = set(features)
        return FeatureRoles(
            tuple(name for name in self.numeric if name not in excluded),
            tuple(name for name in self.categorical if name not in excluded),
        )


DEAL_ROLES = FeatureRoles(
    numeric=tuple(name for name, dtype in FEATURE_TYPES.items() if dtype != "string"),
    categorical=tuple(
        name for name, dtype in FEATURE_TYPES.items() if dtype == "string"
    ),
)


def slugify(model_name: str) -> str:
    """Convert a model name to snake_case for use in file names."""
    return model_name.lower().replace(" ", "_")
