"""Distance-weighted k-nearest neighbours classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.models.base import VECTOR_COLUMN, Classifier
from dealcast.models.design import Design
from dealcast.models.encoding import Encoding
from dealcast.operators.approximate_neighbours import ApproximateIndex
from dealcast.operators.neighbours import NeighbourIndex
from dealcast.schema import PROBABILITY, TARGET
from dealcast.sources import files
from dealcast.sources.scratch import materialize

N_NEIGHBOURS = 31


@dataclass(frozen=True)
class NearestNeighbours(Classifier):
    """k-NN model whose training rows remain a distributed table, whether or not it is saved.

    A ``recall`` below 1 enables approximate search, which skips most of a large table. Only about
    that fraction of the returned neighbours are true nearest neighbours.
    """

    index: NeighbourIndex | ApproximateIndex
    recall: float = 1.0

    @classmethod
    def fit(
        cls, design: Design, k: int = N_NEIGHBOURS, recall: float = 1.0
    ) -> NearestNeighbours:
        points_df = design.rows.select(
            F.struct(*design.keys).alias("key"),
            F.col(TARGET).alias("label"),
            design.encoding.compact.alias("vector"),
        )
        n_numeric = len(design.encoding.numeric)
        if recall < 1:
            return cls(
                ApproximateIndex.build(points_df, design.n_rows, n_numeric, k, recall),
                recall,
            )
        return cls(NeighbourIndex.build(points_df, design.n_rows, n_numeric, k))

    def score(self, encoded: DataFrame, encoding: Encoding) -> DataFrame:
        """Score rows by inverse-distance vote. If any neighbours are at distance 0, only they vote."""
        # Materialize so that the generated row IDs stay stable across all passes of the search.
        df = materialize(encoded.withColumn("_query", F.monotonically_increasing_id()))
        queries_df = df.select(
            F.col("_query").alias("query"), F.col(VECTOR_COLUMN).alias("vector")
        )
        distance = F.col("distance")
        label = F.col("label")
        weight = F.try_divide(F.lit(1.0), distance)
        probability = F.coalesce(
            F.avg(F.when(distance == 0, label)),
            F.try_divide(F.sum(label * weight), F.sum(weight)),
        )
        scores_df = (
            self.index.nearest(queries_df)
            .groupBy(F.col("query").alias("_query"))
            .agg(
                F.min(distance).alias("nearest_distance"),
                F.max(distance).alias("farthest_distance"),
                probability.alias(PROBABILITY),
            )
        )
        return df.join(scores_df, "_query").drop("_query")

    def save(self, spark: SparkSession, path: str) -> None:
        self.index.save(path)
        files.write_json(spark, f"{path}/search.json", {"recall": self.recall})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NearestNeighbours:
        recall = files.read_json(spark, f"{path}/search.json")["recall"]
        return cls(
            (ApproximateIndex if recall < 1 else NeighbourIndex).load(spark, path),
            recall,
        )
