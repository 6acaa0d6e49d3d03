import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealcast.llm.batches import stream_groups, batch_by_group
from dealcast.llm.components import connected_components
from dealcast.llm.frames import salted_left_join, with_positions
from tests.helpers import simulate_cluster, make_df, sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 8))
def test_groups_are_preserved_for_any_batch_size(keys, batch_rows, min_rows):
    keys = sorted(keys)
    batches = [
        b for b in pa.table({"k": np.array(keys, int)}).to_batches(batch_rows) if len(b)
    ]

    streamed_keys = [
        pa.Table.from_batches(group)["k"].to_pylist()
        for group in stream_groups(batches, "k")
    ]
    assert streamed_keys == [[key] * keys.count(key) for key in sorted(set(keys))]

    batched_keys = [
        table["k"].to_pylist() for table in batch_by_group(batches, "k", min_rows)
    ]
    assert sum(batched_keys, []) == keys
    assert sum(len(set(table_keys)) for table_keys in batched_keys) == len(set(keys))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn(
        "key", F.expr("IF(id < 3000, 0, nullif(id, 3999))")
    )
    lookup_df = make_df(spark, "key long, value string", (0, "hot"), (3000, "rare"))
    with simulate_cluster(spark), settings(spark, NO_COALESCE_CONF):
        joined_df = salted_left_join(skewed_df, lookup_df, "key", "id").withColumn(
            "task", F.spark_partition_id()
        )
        joined_df = joined_df.toPandas()
    assert len(joined_df) == 4000
    assert joined_df["value"].value_counts().to_dict() == {"hot": 3000, "rare": 1}
    assert joined_df["task"].value_counts().max() < 2000


def test_positions_follow_range_partitioned_order(spark):
    shuffled_df = spark.range(500).select(((F.col("id") * 77) % 500).alias("n"))
    sorted_df = shuffled_df.repartitionByRange(7, "n").sortWithinPartitions("n")
    assert sorted_rows(with_positions(sorted_df)) == [(n, n) for n in range(500)]


def test_connected_components_on_long_paths_and_large_star(spark):
    path = random.Random(1).sample(range(1000, 1400), 400)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(-200, -1))]
    edges += [(900, leaf) for leaf in range(500)]
    edges_df = make_df(
        spark, "node long, root long", *((max(edge), min(edge)) for edge in edges)
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = sorted_rows(connected_components(edges_df))
    expected = {n: -200 for n in range(-199, 0)} | {n: 0 for n in [*range(1, 500), 900]}
    assert actual == sorted((expected | {n: 1000 for n in range(1001, 1400)}).items())
