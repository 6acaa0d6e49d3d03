"""Class-balanced logistic regression with an L2 penalty on the encoded columns, without rescaling.

The fit minimises ``strength * sum(weight * log loss) + sum(coefficient ** 2) / 2``. One-hot blocks
make this problem ill-conditioned, so MLlib's L-BFGS needs over two hundred passes. MLlib's Newton
solver needs about six, but scales its built-in penalty differently. The penalty is therefore
applied through data augmentation: one heavily weighted, nearly neutral prior row per coefficient
(Sullivan and Greenland, International Journal of Epidemiology 42(1), 2013). The optimum is unique,
so the choice of solver affects the cost of a fit but not its result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.errors import FittingError
from dealcast.functions.literals import array_literal
from dealcast.models.base import VECTOR_COLUMN, Classifier
from dealcast.models.design import Design
from dealcast.models.encoding import Encoding
from dealcast.operators.columns import with_pushdown_barrier
from dealcast.schema import PROBABILITY
from dealcast.session import cached, map_concurrently
from dealcast.sources import files

REGULARIZATION_STRENGTH = 0.1
MAX_ITERATIONS = 3_000

NEWTON, LBFGS = "newton", "l-bfgs"

# Newton's method stores the full Hessian, so MLlib limits it to this many columns plus the
# intercept. It converges quadratically.
MAX_NEWTON_COLUMNS = 4_095
MAX_NEWTON_STEPS = 30
NEWTON_TOLERANCE = 1e-5

# A prior row's loss is quadratic in its coefficient, up to a relative error of about PRIOR_SCALE**2.
PRIOR_SCALE = 1e-4

logger = logging.getLogger(__name__)


class LogisticVariant(NamedTuple):
    """Settings for one fit: inverse regularization strength, excluded features and solvers.

    Excluded features get zero coefficients. Solvers are tried in order until one converges, and
    the reported iteration count is the total across all attempts.
    """

    strength: float = REGULARIZATION_STRENGTH
    without: Sequence[str] = ()
    solvers: Sequence[str] = (NEWTON, LBFGS)


@dataclass(frozen=True)
class Logistic(Classifier):
    intercept: float
    coefficients: list[float]
    iterations: int
    converged: bool
    solver: str

    @classmethod
    def fit(
        cls,
        design: Design,
        strength: float = REGULARIZATION_STRENGTH,
        solvers: Sequence[str] = (NEWTON, LBFGS),
    ) -> Logistic:
        return cls.fit_variants(design, [LogisticVariant(strength, solvers=solvers)])[0]

    @classmethod
    def fit_variants(
        cls, design: Design, variants: Sequence[LogisticVariant]
    ) -> list[Logistic]:
        """Fit several models concurrently on one cached copy of the encoded rows.

        Fitting involves no random sampling, so the input partitioning is left unchanged.
        """
        with cached(design.for_mllib(with_ones=True)) as train_df:
            return map_concurrently(
                train_df.sparkSession, partial(_fit_variant, design, train_df), variants
            )

    def terms(self) -> Column:
        """Return the log-odds term of each feature in ``_vector``: numeric, then categorical."""
        weights = array_literal(self.coefficients, "double")
        return F.concat(
            F.transform(
                f"{VECTOR_COLUMN}.numbers",
                lambda value, idx: value * F.get(weights, idx),
            ),
            F.transform(
                f"{VECTOR_COLUMN}.places", lambda idx: F.zeroifnull(F.get(weights, idx))
            ),
        )

    def probability(self) -> Column:
        """Return the win probability as a native Spark expression over ``_vector``."""
        log_odds = F.aggregate(
            self.terms(), F.lit(self.intercept), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))

    def score(self, encoded: DataFrame, encoding: Encoding) -> DataFrame:
        return with_pushdown_barrier(encoded, {PROBABILITY: self.probability()})

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/coefficients.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Logistic:
        return cls(**files.read_json(spark, f"{path}/coefficients.json"))


def _fit_variant(design: Design, rows: DataFrame, variant: LogisticVariant) -> Logistic:
    if variant.without:
        mask = [
            float(name not in variant.without) for name in design.encoding.term_features
        ]
        masker = ElementwiseProduct(
            scalingVec=[*mask, 1.0], inputCol="all", outputCol="features"
        )
        rows = masker.transform(rows.withColumnRenamed("features", "all")).select(
            *rows.columns
        )

    model, iterations = None, 0
    for solver in variant.solvers:
        if solver == NEWTON and design.width > MAX_NEWTON_COLUMNS:
            continue
        model = _SOLVERS[solver](rows, design, variant.strength)
        iterations += model.iterations
        if model.converged:
            break
    if model is None:
        raise FittingError(f"{design.width:,} encoded columns need the solver {LBFGS}")
    logger.log(
        logging.INFO if model.converged else logging.WARNING,
        "Logistic regression used %d iterations and ended with %s; converged: %s",
        iterations,
        model.solver,
        model.converged,
    )
    return replace(model, iterations=iterations)


def _fit_by_newton(rows: DataFrame, design: Design, strength: float) -> Logistic:
    """Fit with Newton's method. The intercept is the constant column's unpenalised coefficient."""
    n_columns = design.width
    prior_features = F.transform(
        F.sequence(F.lit(0), F.lit(n_columns)),
        lambda idx: F.when(idx == F.col("id"), PRIOR_SCALE).otherwise(0.0),
    )
    prior_df = rows.sparkSession.range(0, n_columns, 1, 1).select(
        array_to_vector(prior_features),
        F.lit(0.5),
        F.lit(4 / (strength * PRIOR_SCALE**2)),
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        fitIntercept=False,
        weightCol="weight",
        maxIter=MAX_NEWTON_STEPS,
        tol=NEWTON_TOLERANCE,
    ).fit(rows.union(prior_df))
    solution = model.coefficients.toArray().tolist()
    iterations = model.summary.numIterations
    converged = iterations < MAX_NEWTON_STEPS and all(map(math.isfinite, solution))
    return Logistic(solution[-1], solution[:-1], iterations, converged, NEWTON)


def _fit_by_lbfgs(rows: DataFrame, design: Design, strength: float) -> Logistic:
    """Fit with L-BFGS, which fits its own intercept and gives the constant column zero weight."""
    model = LogisticRegression(
        regParam=1 / (strength * design.n_rows),
        standardization=False,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=1e-13,
    ).fit(rows)
    iterations = model.summary.totalIterations
    coefficients = model.coefficients.toArray().tolist()[:-1]
    return Logistic(
        model.intercept, coefficients, iterations, iterations < MAX_ITERATIONS, LBFGS
    )


_SOLVERS = {NEWTON: _fit_by_newton, LBFGS: _fit_by_lbfgs}
