import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealcast.errors import FittingError
from dealcast.llm import language, quality, queries
from tests.helpers import make_df, sorted_rows
from tests.llm.corpus import documents, edge_case_documents, random_text, records

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_discriminant_matches_reference_formula(spark):
    rng = np.random.default_rng(2)
    classes = [
        rng.normal(size=(40, 3)) * [3, 1, 1],
        rng.normal(1, size=(90, 3)).cumsum(1),
    ]
    rows = [(point.tolist(), label) for label in (0, 1) for point in classes[label]]
    invalid_rows = [([9.0] * 3, None), ([9.0] * 3, 2), (None, 1)]
    model = quality.fit_discriminant(
        make_df(spark, EXAMPLES_SCHEMA, *rows, *invalid_rows), 0.3, 0.2
    )

    points = np.vstack(classes)
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    densities = []
    for samples, covariance in zip(classes, covariances):
        pooled = (
            0.7 * covariance + 0.3 * (40 * covariances[0] + 90 * covariances[1]) / 130
        )
        shrunk = 0.8 * pooled + 0.2 * np.diag(points.var(0))
        centered = points - samples.mean(0)
        distances = np.einsum("ij,jk,ik->i", centered, np.linalg.inv(shrunk), centered)
        densities.append(
            (len(samples) + 1) * np.exp(-distances / 2) / np.linalg.det(shrunk) ** 0.5
        )
    assert model.probabilities(points) == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize("labels, expected", [((), 0.5), ((1, 1), 0.75), ((0, 1), 0.5)])
def test_falls_back_to_prior_with_too_few_or_identical_examples(
    spark, labels, expected
):
    point = quality.statistics_of(b"")
    model = quality.fit_discriminant(
        make_df(spark, EXAMPLES_SCHEMA, *((point, label) for label in labels))
    )
    scores = documents(spark, *edge_case_documents()).select(
        model.score(quality.text_statistics("text"))
    )
    assert [score for (score,) in scores.collect()] == pytest.approx([expected] * 11)


def test_predicts_quality_on_held_out_documents(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in records(medium_dir, "labels")}
    scored = queries.score_quality(spark, medium_dir).collect()
    assert len(scored) == len(records(medium_dir, "documents"))
    assert all(row.held_out == (fold(row.doc_id, 3) == 1) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.9


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, small_dir, tmp_path
):
    def in_fold(fold_index, n_folds):
        return F.expr(f"crc32(CAST(doc_id AS string)) % {n_folds} = {fold_index}")

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    docs = docs.withColumn("lang", F.when(in_fold(0, 5), "xx").otherwise(F.col("lang")))
    labels = labels.withColumn(
        "quality", F.abs(F.col("quality") - in_fold(1, 3).cast("int"))
    )
    docs.withColumn("source", F.lit("other")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.score_quality, queries.predict_languages):
        assert sorted_rows(query(spark, str(tmp_path))) == sorted_rows(
            query(spark, small_dir)
        )


def test_predicts_languages_on_held_out_documents(spark, medium_dir):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in records(medium_dir, "documents")
    }
    predictions = queries.predict_languages(spark, medium_dir).collect()
    assert len(predictions) == len(expected_langs)
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.02


def test_rejects_low_margin_predictions_and_texts_without_letters(spark):
    alphabets = {"aa": "abc", "zz": "xyz"}
    examples = [
        (n, random_text(n, 60, alphabets[lang]), lang, "s")
        for n in range(30)
        for lang in alphabets
    ]
    examples += [
        (99, "xyz zyx", "zz", "s"),
        (98, "123", "no letters", "s"),
        (97, "abc", None, "s"),
    ]
    dictionaries = language.fit_dictionaries(documents(spark, *examples))
    assert list(dictionaries) == ["zz", "aa"]

    texts = [
        random_text("x", 40, "abc").upper(),
        random_text("x", 300, "abc") + random_text("x", 30_000, "xyz"),
        "ж",
        None,
        "12 !! ²",
    ]
    predictions = language.identify_languages(
        documents(spark, *enumerate(texts)), dictionaries
    )
    assert sorted_rows(predictions.select("doc_id", "lang_pred", "rejected")) == [
        (0, "aa", False),
        (1, "zz", False),
        (2, "zz", True),
        (3, "und", True),
        (4, "und", True),
    ]
    with pytest.raises(FittingError, match="more than 1 languages"):
        language.fit_dictionaries(documents(spark, *examples), max_languages=1)


def test_accepts_text_with_letters_given_zero_or_one_language():
    assert language.classifier({"en": b" a "}, 0.02)(b"words") == (
        "en",
        1.0,
        1.0,
        False,
    )
    assert language.classifier({}, 0.02)(b"words") == ("und", 0.0, 0.0, False)
