"""Summary tables for interpreting fitted models."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.literals import array_literal
from dealcast.models.base import VECTOR_COLUMN, WinModel
from dealcast.models.boosting import BinnedBoosting
from dealcast.models.design import Design
from dealcast.models.encoding import Encoding
from dealcast.models.forest import BinnedForest
from dealcast.models.logistic import Logistic
from dealcast.models.mllib import DecisionTree
from dealcast.plans.uploads import require_features
from dealcast.schema import PROBABILITY, TARGET
from dealcast.session import run_concurrently, create_local_dataframe
from dealcast.sources.scratch import create_scratch_folder, scratch_scope


class _Node(NamedTuple):
    path: str
    column: int | None
    split_value: float | None


def coefficient_table(
    spark: SparkSession, model: Logistic, encoding: Encoding
) -> DataFrame:
    """Return each term's coefficient and odds ratio. The intercept has index -1."""
    terms = zip(["intercept", *encoding.terms], [model.intercept, *model.coefficients])
    records = (
        {"term": term, "term_index": index, "coefficient": coefficient}
        for index, (term, coefficient) in enumerate(terms, -1)
    )
    df = create_local_dataframe(
        spark, records, "term string, term_index int, coefficient double"
    )
    return df.withColumn("odds_ratio", F.exp("coefficient"))


def extract_tree_rules(tree: DecisionTree, design: Design) -> DataFrame:
    """Return one row per node, with its split and counts of the training rows that reach it.

    The root's path is ``T``; a child appends ``L`` where ``term <= split_value``, else ``R``.
    """
    spark = design.rows.sparkSession
    with scratch_scope(spark):
        model_path = f"{create_scratch_folder(spark)}/tree"
        tree.save(spark, model_path)
        nodes_by_id = {
            row["id"]: row for row in spark.read.parquet(f"{model_path}/data").collect()
        }
    nodes = list(_iter_nodes(nodes_by_id, 0, "T"))
    leaf_paths = [node.path for node in nodes if node.column is None]
    scored_df = WinModel(design.encoding, tree).score(design.rows, TARGET)
    leaf_counts = (
        scored_df.groupBy("leaf_id").agg(F.count("*"), F.sum(TARGET)).collect()
    )
    terms = design.encoding.terms

    def summarize_node(node: _Node) -> dict:
        subtree_counts = [
            counts
            for leaf_id, *counts in leaf_counts
            if leaf_paths[leaf_id].startswith(node.path)
        ]
        n_rows, n_won = map(sum, zip(*subtree_counts))
        won_share = n_won / design.n_won
        lost_share = (n_rows - n_won) / design.n_lost
        return {
            "node_path": node.path,
            "term": None if node.column is None else terms[node.column],
            "split_value": node.split_value,
            "n_rows": n_rows,
            "n_won": n_won,
            "won_probability": won_share / (won_share + lost_share),
        }

    schema = (
        "node_path string, term string, split_value double, "
        "n_rows bigint, n_won bigint, won_probability double"
    )
    return create_local_dataframe(spark, map(summarize_node, nodes), schema)


def feature_importances(
    spark: SparkSession, forest: BinnedForest, encoding: Encoding
) -> DataFrame:
    """Return each feature's share of the impurity decrease, summed over its encoded columns."""
    importances = defaultdict(list)
    for feature, importance in zip(encoding.term_features, forest.importances()):
        importances[feature].append(importance)
    ranked_features = sorted(
        encoding.roles.names, key=lambda name: -sum(importances[name])
    )
    records = (
        {
            "feature": name,
            "role": "numeric" if name in encoding.roles.numeric else "categorical",
            "n_columns": len(importances[name]),
            "importance": math.fsum(importances[name]),
            "importance_rank": rank,
        }
        for rank, name in enumerate(ranked_features, 1)
    )
    schema = "feature string, role string, n_columns int, importance double, importance_rank int"
    return create_local_dataframe(spark, records, schema)


def compute_loss_curve(
    boosting: BinnedBoosting, design: Design, test_df: DataFrame
) -> DataFrame:
    """Compute the mean training and test log loss after each tree, in one pass per dataset.

    ``baseline_loss`` is the test loss of always predicting the training win rate.
    """
    spark = test_df.sparkSession
    class_size = F.when(F.col(TARGET) == 1, design.n_won).otherwise(design.n_lost)
    train_losses, test_losses, (baseline_loss,) = run_concurrently(
        spark,
        lambda: boosting.losses(design.rows, design.encoding),
        lambda: boosting.losses(test_df, design.encoding),
        test_df.agg(F.avg(-F.log(class_size / design.n_rows))).first,
    )
    records = (
        {
            "n_trees": n_trees,
            "fit_loss": train_loss,
            "test_loss": test_loss,
            "baseline_loss": baseline_loss,
        }
        for n_trees, (train_loss, test_loss) in enumerate(
            zip(train_losses, test_losses), 1
        )
    )
    schema = "n_trees int, fit_loss double, test_loss double, baseline_loss double"
    return create_local_dataframe(spark, records, schema)


def top_feature_contributions(
    model: WinModel, df: DataFrame, keys: Sequence[str], n_reasons: int
) -> DataFrame:
    """Return each row's top features by absolute contribution to a logistic model's log odds.

    Ties are broken by feature name. A ``contribution`` is relative to the feature's mean effect
    on the training data, which is 0 for a standardised numeric feature and is derived from the
    stored level frequencies for a categorical one.
    """
    encoding = model.encoding
    logistic = model.classifier
    require_features(df, encoding.roles)
    mean_effects = {encoder.feature: 0.0 for encoder in encoding.numeric}
    for encoder, (start, end) in zip(
        encoding.categorical, pairwise(encoding.block_starts)
    ):
        mean_effects[encoder.feature] = math.sumprod(
            encoder.shares, logistic.coefficients[start:end]
        )
    mean_effects |= {
        name: 0.0 for name in encoding.roles.names if name not in mean_effects
    }
    features = ({"name": name, "mean": mean} for name, mean in mean_effects.items())

    def build_contribution(feature: Column, term: Column) -> Column:
        contribution = F.zeroifnull(term) - feature["mean"]
        fields = feature["name"].alias("feature"), contribution.alias("contribution")
        return F.struct((-F.abs(contribution)).alias("order"), *fields)

    feature_array = array_literal(features, "struct<name string, mean double>")
    top_contributions = F.slice(
        F.sort_array(F.zip_with(feature_array, logistic.terms(), build_contribution)),
        1,
        n_reasons,
    )
    scored_df = logistic.score(
        df.select(*keys, encoding.compact.alias(VECTOR_COLUMN)), encoding
    )
    ranked_df = scored_df.select(*keys, PROBABILITY, F.posexplode(top_contributions))
    rank = (F.col("pos") + 1).alias("reason_rank")
    return ranked_df.select(*keys, rank, "col.feature", "col.contribution", PROBABILITY)


def _iter_nodes(
    nodes_by_id: Mapping[int, Row], node_id: int, path: str
) -> Iterator[_Node]:
    """Traverse a saved model's subtree in preorder, which matches MLlib's leaf numbering."""
    node = nodes_by_id[node_id]
    if node["leftChild"] < 0:
        yield _Node(path, None, None)
    else:
        split = node["split"]
        yield _Node(path, split["featureIndex"], split["leftCategoriesOrThreshold"][0])
        yield from _iter_nodes(nodes_by_id, node["leftChild"], path + "L")
        yield from _iter_nodes(nodes_by_id, node["rightChild"], path + "R")
