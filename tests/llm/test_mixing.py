from itertools import cycle

import pytest
from pyspark.sql import functions as F

from dealcast.llm import mixing, queries
from tests.helpers import make_df, sorted_rows
from tests.llm.corpus import records, split_words

MEASURED_DOCS_SCHEMA = "doc_id long, source string, size long, quality double"


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped_targets = {}
    while True:
        size_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    rows_by_source = {
        row.source: [other for other in rows if other.source == row.source]
        for row in rows
    }
    sizes = {
        source: sum(row.size or 0 for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        sampled_size = sum((row.size or 0) * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target) <= max(row.size or 0 for row in source_rows) / 2
        )
        copy_counts = {row.copies for row in source_rows}
        assert max(copy_counts) <= 2 and max(copy_counts) - min(copy_counts) <= 1


def test_source_mix_meets_targets(spark, medium_dir):
    rows = queries.plan_source_mix(spark, medium_dir).collect()
    docs = records(medium_dir, "documents")
    expected_sizes = [(doc["doc_id"], len(split_words(doc["text"]))) for doc in docs]
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(expected_sizes)
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(rows)


def test_handles_edge_case_rows_and_many_duplicates(spark):
    rows = [
        *[(1, "z", 10, 0.5)] * 300,
        (None, None, 40, None),
        (2, None, 25, float("nan")),
        (3, "Z", None, -1.0),
        (4, "é", 900, float("inf")),
        (5, "", 7, 0.0),
    ]
    docs_df = make_df(spark, MEASURED_DOCS_SCHEMA, *rows).withColumns(
        {"_cell": F.lit(1), "target": F.lit("old")}
    )
    mixed_df = queries.mix_documents(docs_df)
    mixed_rows = mixed_df.collect()
    assert len(mixed_rows) == len(rows) and {row["_cell"] for row in mixed_rows} == {1}
    assert_meets_targets(mixed_rows)
    assert mixing.explode_copies(mixed_df).count() == sum(
        row.copies for row in mixed_rows
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    rows = [(doc_id, "hot", 1, 1.0 if doc_id % 2 else 0.25) for doc_id in range(20_000)]
    docs_df = make_df(spark, MEASURED_DOCS_SCHEMA, *rows, (0, "unlisted", 0, 1.0))
    weights_df = make_df(spark, "source string, weight int", ("hot", 1))
    sample, repartitioned_sample = (
        sorted_rows(
            mixing.explode_copies(
                mixing.mix_sources(df, weights_df, scale=0.05)
            ).select("doc_id")
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sample == repartitioned_sample and len(sample) == 1000
    assert sum(doc_id % 2 for (doc_id,) in sample) == pytest.approx(795, abs=45)


def test_plain_varied_text_gets_highest_quality_weight():
    texts = (
        b"a calm river ran by the mill",
        b"buy buy buy buy buy buy",
        b"WIN!! $$$ NOW!!",
        b" ",
    )
    sizes, weights = zip(*map(mixing.size_and_quality_of, texts))
    assert sizes == (7, 6, 3, 0) and weights[0] == 1 and max(weights[1:]) < 0.2
