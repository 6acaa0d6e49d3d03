"""Classification metrics computed from the confusion counts ``tn``, ``fp``, ``fn`` and ``tp``.

Won is the positive class, and undefined ratios default to 0. The formulas are SQL strings because
these need a single JVM call, whereas Column arithmetic needs several per operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealcast.schema import LOST, WON

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRICS = ("accuracy", "auc", "precision_won", "recall_won", "f1_won", "mcc")
REPORT_METRICS = ("precision_value", "recall_value", "f1_value")
REPORT_DECIMALS = 4

_WON = "(tp + fn)"
_LOST = "(tn + fp)"
_ROWS = "(tn + fp + fn + tp)"


def confusion_counts(
    n_won: Column, n_lost: Column, predicted_won: Column
) -> list[Column]:
    """Build the four confusion count aggregates from per-row counts of won and lost deals."""
    cells = {
        "tn": F.when(predicted_won, 0).otherwise(n_lost),
        "fp": F.when(predicted_won, n_lost).otherwise(0),
        "fn": F.when(predicted_won, 0).otherwise(n_won),
        "tp": F.when(predicted_won, n_won).otherwise(0),
    }
    return [F.sum(n_deals).alias(name) for name, n_deals in cells.items()]


def confusion_metrics() -> dict[str, Column]:
    """Return the metrics derived from the confusion counts, keyed by output column name."""
    accuracy = F.expr(_safe_divide_sql("tp + tn", _ROWS))
    baseline_accuracy = majority_accuracy(F.expr(_WON), F.expr(_LOST))
    precision, recall, f1 = map(F.expr, _class_metrics_sql("tp", "fp", "fn"))
    return {
        "n_rows": F.expr(_ROWS),
        "n_won": F.expr(_WON),
        "n_lost": F.expr(_LOST),
        "accuracy": accuracy,
        "precision_won": precision,
        "recall_won": recall,
        "f1_won": f1,
        "mcc": F.expr(_mcc_sql()),
        "majority_accuracy": baseline_accuracy,
        "gain": accuracy - baseline_accuracy,
    }


def majority_accuracy(n_won: Column, n_lost: Column) -> Column:
    """Return the baseline accuracy of always predicting the majority class."""
    return F.try_divide(F.greatest(n_won, n_lost), n_won + n_lost)


def confusion_rows() -> Column:
    """Build a generator expression for the two confusion matrix rows, lost class first."""
    columns = ("actual_class", "predicted_lost", "predicted_won")
    return _stack_rows(columns, ("0", "tn", "fp"), ("1", "fn", "tp"))


def class_report_rows() -> Column:
    """Build a generator expression for five rows: each class, accuracy, macro and weighted avg."""
    lost_metrics = _class_metrics_sql("tn", "fn", "fp")
    won_metrics = _class_metrics_sql("tp", "fp", "fn")
    macro_avg = (f"({a} + {b}) / 2" for a, b in zip(lost_metrics, won_metrics))
    weighted_avg = (
        _safe_divide_sql(f"{a} * {_LOST} + {b} * {_WON}", _ROWS)
        for a, b in zip(lost_metrics, won_metrics)
    )
    return _stack_rows(
        ("report_row", *REPORT_METRICS, "support"),
        (f"'{LOST}'", *lost_metrics, _LOST),
        (f"'{WON}'", *won_metrics, _WON),
        ("'accuracy'", *[_safe_divide_sql("tp + tn", _ROWS)] * 3, _ROWS),
        ("'macro avg'", *macro_avg, _ROWS),
        ("'weighted avg'", *weighted_avg, _ROWS),
    )


def round_metrics(*metrics: str) -> dict[str, Column]:
    """Round the named columns to four decimal places using half-even rounding."""
    return {name: F.bround(name, REPORT_DECIMALS) for name in metrics}


def _stack_rows(columns: Sequence[str], *rows: Sequence[str]) -> Column:
    values = ", ".join(value for row in rows for value in row)
    return F.expr(f"stack({len(rows)}, {values})").alias(*columns)


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> list[str]:
    """Return SQL expressions for the precision, recall and F1 of one class."""
    return [
        _safe_divide_sql(tp, f"{tp} + {fp}"),
        _safe_divide_sql(tp, f"{tp} + {fn}"),
        _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    ]


def _mcc_sql() -> str:
    """Return SQL for MCC, in doubles as the marginal product overflows bigint at 110,000 rows."""
    marginal_product = f"(double(tp + fp) * (tn + fn)) * (double({_WON}) * {_LOST})"
    return _safe_divide_sql(
        "double(tp) * tn - double(fp) * fn", f"sqrt({marginal_product})"
    )
