"""Simple single-machine reference implementations of the models and metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd

from dealcast.jobs.features_sql import DEAL_FEATURES_SQL
from dealcast.schema import DEAL_ROLES, FeatureRoles
from tests.helpers import read_source, run_sql

THRESHOLD_GRID = [0.2 + index * ((0.2 + 0.01) - 0.2) for index in range(62)]


def labelled_uploads(source_dir: str) -> pd.DataFrame:
    uploads = read_source(source_dir, "deal_uploads").to_pandas()
    return uploads[uploads.target.isin([0, 1])].sort_values(["created_date", "row_id"])


def crm_features(source_dir: str) -> pd.DataFrame:
    features = run_sql(DEAL_FEATURES_SQL, source_dir).to_pandas()
    return features.sort_values(["created_date", "id", "lead_id"])


def slice_quintiles(df: pd.DataFrame, start: int, end: int) -> pd.DataFrame:
    return df.iloc[len(df) * start // 5 : len(df) * end // 5]


def encode(
    train_df: pd.DataFrame, df: pd.DataFrame, roles: FeatureRoles = DEAL_ROLES
) -> pd.DataFrame:
    """Build the design matrix for ``df``, with a column per term, using ``train_df`` statistics."""
    columns = {}
    for name in roles.numeric:
        train_values, values = (
            frame[name].astype(float).replace([np.inf, -np.inf], np.nan)
            for frame in (train_df, df)
        )
        if train_values.notna().any():
            imputed = train_values.fillna(train_values.median())
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1.0
            columns[name] = (
                values.fillna(train_values.median()) - imputed.mean()
            ) / scale
    for name in roles.categorical:
        for level in sorted(train_df[name].dropna().unique()):
            columns[f"{name}={level}"] = (
                df[name].fillna(min(train_df[name].mode())) == level
            )
    return pd.DataFrame(columns).astype(float)


def fit_logistic_regression(
    matrix: pd.DataFrame, target: pd.Series, inverse_reg: float = 0.1
) -> np.ndarray:
    """Fit a class-balanced, L2-regularised model and return the intercept, then the coefficients."""
    x = np.column_stack([np.ones(len(matrix)), matrix])
    y = target.to_numpy(float)
    sample_weight = (
        inverse_reg * len(y) / (2 * np.where(y == 1, y.sum(), (1 - y).sum()))
    )
    penalty = np.diag([0.0] + [1.0] * matrix.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ beta)
        gradient = x.T @ (sample_weight * (p - y)) + penalty @ beta
        beta -= np.linalg.solve(
            (x.T * (sample_weight * p * (1 - p))) @ x + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-7
    return beta


def logistic_scores(
    train_df: pd.DataFrame,
    df: pd.DataFrame,
    inverse_reg: float = 0.1,
    roles: FeatureRoles = DEAL_ROLES,
) -> np.ndarray:
    beta = fit_logistic_regression(
        encode(train_df, train_df, roles), train_df.target, inverse_reg
    )
    terms = encode(train_df, df, roles).to_numpy() * beta[1:]
    return sigmoid(beta[0] + terms.sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def auc(target, scores) -> float:
    target = np.asarray(target)
    scores = np.asarray(scores)
    margins = scores[target == 1][:, None] - scores[target == 0]
    return float((np.sign(margins) + 1).mean() / 2)


def accuracy(target, scores, threshold: float) -> float:
    return float(((np.asarray(scores) >= threshold) == np.asarray(target)).mean())


def best_threshold(target, scores) -> float:
    return THRESHOLD_GRID[
        int(
            np.argmax(
                [accuracy(target, scores, candidate) for candidate in THRESHOLD_GRID]
            )
        )
    ]
