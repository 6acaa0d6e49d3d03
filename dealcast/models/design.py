"""Training data and its feature encoding, which is fitted once and shared by all classifiers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.errors import FittingError
from dealcast.models.encoding import Encoding, fit_encoding
from dealcast.plans.uploads import require_features
from dealcast.schema import DEAL_ROLES, TARGET, FeatureRoles
from dealcast.sources.scratch import get_shared_folder

# Iterative training runs hundreds of stages, so partitions must amortise task overhead while still
# fitting in memory. The default partition count is exceeded only when the data size requires it.
MIN_PARTITION_ROWS = 16_000
DEFAULT_PARTITIONS = 64
MAX_PARTITION_BYTES = 256 * 1024**2


@dataclass(frozen=True)
class Design:
    """Labelled training rows with their key columns and fitted encoding."""

    rows: DataFrame
    keys: tuple[str, ...]
    encoding: Encoding
    n_won: int
    n_lost: int

    @property
    def n_rows(self) -> int:
        return self.n_won + self.n_lost

    @property
    def width(self) -> int:
        return self.encoding.block_starts[-1]

    def laid_out(self, min_rows: int = MIN_PARTITION_ROWS, n_trees: int = 1) -> Design:
        """Hash-partition and sort the rows by key, for training that samples them repeatedly.

        The partitioning depends only on the data. Seeded sampling is therefore reproducible across
        clusters and input layouts, and when a lost partition is recomputed.
        """
        # Tree training stores each row's sparse vector, a bin per column and a sample count per tree.
        row_bytes = 12 * len(self.encoding.roles.names) + 4 * (self.width + n_trees)
        partitions_by_rows = min(DEFAULT_PARTITIONS, math.ceil(self.n_rows / min_rows))
        partitions_by_size = math.ceil(self.n_rows * row_bytes / MAX_PARTITION_BYTES)
        repartitioned = self.rows.repartition(
            max(partitions_by_rows, partitions_by_size), *self.keys
        )
        return replace(self, rows=repartitioned.sortWithinPartitions(*self.keys))

    def require_both_classes(self) -> None:
        if not (self.n_won and self.n_lost):
            raise FittingError(
                f"The fitting rows need both classes but hold {self.n_won} won "
                f"and {self.n_lost} lost deals"
            )

    def for_mllib(self, with_ones: bool = False) -> DataFrame:
        """Return ``features``, ``label`` and class-balanced ``weight`` columns for MLlib.

        ``with_ones`` appends a constant 1 to the features.
        """
        self.require_both_classes()
        # Long training runs can truncate their lineage only if a checkpoint directory is set.
        get_shared_folder(self.rows.sparkSession)
        class_size = F.when(F.col(TARGET) == 1, self.n_won).otherwise(self.n_lost)
        encoded = self.rows.select(
            self.encoding.compact.alias("vector"),
            F.col(TARGET).cast("double").alias("label"),
            (F.lit(self.n_rows / 2) / class_size).alias("weight"),
        )
        return self.encoding.as_mllib_features(encoded, "vector", with_ones)


def prepare_design(
    rows: DataFrame, keys: Sequence[str], roles: FeatureRoles = DEAL_ROLES
) -> Design:
    """Validate labelled training rows and fit the encoding on them."""
    require_features(rows, roles)
    n_won, n_lost = rows.agg(
        F.count_if(F.col(TARGET) == 1), F.count_if(F.col(TARGET) == 0)
    ).first()
    if n_won + n_lost == 0:
        raise FittingError("There are no fitting rows")
    encoding = fit_encoding(rows, roles, n_won + n_lost)
    if not encoding.terms:
        raise FittingError("No feature has a value among the fitting rows")
    return Design(rows, tuple(keys), encoding, n_won, n_lost)
