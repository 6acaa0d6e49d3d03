"""Test that multi-pass training caches its input instead of recomputing it."""

from pyspark.sql import functions as F

from dealcast.models import Design, ensembles, prepare_design
from dealcast.models.mllib import DecisionTree
from dealcast.schema import FeatureRoles


def test_decision_tree_encodes_each_row_once(spark, monkeypatch):
    df = spark.range(400).withColumns(
        {"x": F.col("id") % 17, "target": F.col("id") % 17 % 2}
    )
    design = prepare_design(df, ["id"], FeatureRoles(("x",), ()))
    n_encoded = spark.sparkContext.accumulator(0)
    original_for_mllib = Design.for_mllib

    @F.udf("double")
    def count_calls(label):
        n_encoded.add(1)
        return label

    def spy_for_mllib(train_design):
        return original_for_mllib(train_design).withColumn(
            "label", count_calls("label")
        )

    monkeypatch.setattr(Design, "for_mllib", spy_for_mllib)
    assert DecisionTree.fit(design).model.depth > 0
    assert n_encoded.value == 400


def test_persisted_caches_deserialized_and_unpersists_on_exit(spark):
    with ensembles.persisted(
        spark.sparkContext.parallelize(range(4), 2).map(str)
    ) as rdd:
        assert rdd.collect() == list("0123")
        storage_level = rdd.getStorageLevel()
        assert (
            storage_level.deserialized
            and storage_level.useMemory
            and storage_level.useDisk
        )
    assert not rdd.is_cached
