"""Test the pipeline and queries on empty tables and edge-case tables with conflicting column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealcast.llm import queries
from tests.helpers import simulate_cluster, make_df, sorted_rows, settings
from tests.llm.corpus import SCHEMAS, documents, edge_case_documents, random_text
from tests.test_plans import iter_plan_nodes, executed_plan

EDGE_CASE_ROW_COUNTS = {
    queries.archive_pages: 4,
    queries.score_quality: 11,
    queries.group_near_duplicates: 11,
    queries.search_embeddings: 1,
    queries.plan_source_mix: 11,
    queries.filter_urls: 4,
    queries.predict_languages: 11,
    queries.measure_repeats: 11,
    queries.check_quality_rules: 11,
}
CONFLICTING_COLUMNS = (
    "key _key _salt _copy _cell _row size quality score held_out rejected kept removed copies host "
    "path verdict position length offset payload vector id point fingerprint counts"
).split()


def write_tables(spark, output_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        df = (
            documents(spark, *rows)
            if name == "documents"
            else make_df(spark, schema, *rows)
        )
        df = df.withColumns(
            dict.fromkeys(set(CONFLICTING_COLUMNS) - set(df.columns), F.lit("extra"))
        )
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd corpus"),
        documents=edge_case_documents(),
        labels=[
            *[(1, 1, 0)] * 2,
            (None, 0, 0),
            (4, 0, None),
            (6, None, 1),
            (7, 1, 0),
            (8, 0, 0),
        ],
        pages=[*[(1, "http://a.net/", "<p>")] * 2, (None, None, None), (2, "", "")],
        embeddings=[
            *[(0, [1.0], 1)] * 2,
            (None, None, None),
            (100, None, 1),
            (3, [2.0], None),
        ],
    )


@pytest.mark.parametrize(
    "query", EDGE_CASE_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_queries_handle_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables, query
):
    edge_case_df = query(spark, odd_tables)
    empty_df = query(spark, empty_tables)
    rows = edge_case_df.collect()
    assert len(rows) == EDGE_CASE_ROW_COUNTS[query] and not any(
        "extra" in tuple(row) for row in rows
    )
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_tables, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, odd_tables).collect()
    }
    assert 1 in packed_ids and not packed_ids & {4, 5, -9}


def test_cut_repeats_keeps_utf8_valid_and_clean_documents_unchanged(spark):
    passage = random_text("shared", 60)
    rows = [
        (1, f"oneé{passage}à"),
        (2, f"twoĩ{passage}è"),
        (3, passage),
        (4, "as is"),
        (5, None),
    ]
    deduplicated_df = corpus_pipeline.cut_repeats(spark, documents(spark, *rows), "")
    assert sorted_rows(deduplicated_df.select("doc_id", "text", "n_chars")) == [
        (1, "one", 3),
        (2, "two", 3),
        (4, "as is", 5),
        (5, None, None),
    ]


@pytest.mark.parametrize("stage", range(4))
def test_stage_shuffles_text_column_at_most_once(spark, small_dir, stage):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    with simulate_cluster(spark), settings(
        spark, {"spark.sql.adaptive.enabled": False}
    ):
        plan = executed_plan(
            corpus_pipeline.STAGES[stage][1](spark, docs_df, small_dir)
        )
    exchange_columns = [
        list(node.schema().names())
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "Exchange"
    ]
    assert sum("text" in columns for columns in exchange_columns) == (stage > 0)
    assert plan.toString().count("ArrowEvalPython") <= 1
