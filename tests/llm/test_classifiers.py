"""Tests for the quality and language classifiers on held-out documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose
from tests.support import make_df, collect_sorted
from tillhouse.llm import queries, recipes
from tillhouse.llm.factorisation_machine import FactorisationMachine, SparseRows
from tillhouse.llm.language_id import SpectrumKernel, fit_language_model
from tillhouse.llm.quality import fit_quality_model
from tillhouse.llm.tables import read_corpus_table


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.3, (4, 9))
    values = rng.normal(size=9)
    margin = parameters[0] @ values + sum(
        parameters[1:, a] @ parameters[1:, b] * values[a] * values[b]
        for a, b in combinations(range(9), 2)
    )
    row = SparseRows(np.arange(9), values, np.array([0, 9]))
    probability = FactorisationMachine(parameters).probabilities(row)[0]
    assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_feature_interactions_learn_xor():
    features = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(features, xor_labels, slots=4)
    assert model.probabilities(features) == pytest.approx(xor_labels, abs=0.05)


def test_quality_model_learns_from_capped_sample_and_scores_full_text(spark):
    texts = [(prose if n % 2 else junk)(n, 20 + n) for n in range(400)]
    labels = [(n, n % 2) for n in range(300)] + [(1, None), (3, 7), (None, 1), (999, 0)]
    model = fit_quality_model(
        documents(spark, texts),
        make_df(spark, labels, "doc_id long, label int"),
        max_training_rows=150,
    )
    held_out = [*texts[300:], f"{prose(0, 500)} {junk(0, 20_000)}", *EDGE_CASE_TEXTS]
    scores = [
        s
        for _, s in collect_sorted(
            documents(spark, held_out).select("doc_id", model.score())
        )
    ]
    assert [round(score) for score in scores[:101]] == [0, 1] * 50 + [0]
    assert all(0 <= score <= 1 for score in scores) and scores[101] == scores[102]


def test_kernel_equals_normalised_shared_ngram_count():
    kernel = SpectrumKernel(longest=3)
    texts = ["Banana", "bandana"]
    ngrams_a, ngrams_b = (
        {
            f" {text.lower()} "[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(text) + 2)
        }
        for text in texts
    )
    landmark = kernel.presence(pa.array(texts[1:])).T / len(ngrams_b) ** 0.5
    value = kernel.products(pa.array(texts[:1]), landmark.__getitem__)[0, 0]
    assert value == pytest.approx(
        len(ngrams_a & ngrams_b) / (len(ngrams_a) * len(ngrams_b)) ** 0.5
    )


def test_language_model_learns_rare_language_and_marks_non_alphabetic_text_undetermined(
    spark,
):
    languages = ["en"] * 500 + ["de"] * 30 + ["el"] * 2
    rows = [(n, prose(n, 40, lang), lang) for n, lang in enumerate(languages)]
    rows += [(-1, None, "xx"), (-2, "123", "xx"), (-3, prose(0, 40, "de"), None)]
    train_df = make_df(spark, rows, "doc_id long, text string, lang string")
    model = fit_language_model(train_df, landmarks=20, max_training_rows=60)
    assert model.languages == ["de", "el", "en"]

    held_out = [prose(-1, 30, lang) for lang in model.languages]
    held_out += [
        f"{prose(-1, 8000, 'de')} {prose(-1, 20_000, 'el')}",
        None,
        "",
        "12 + 3 😀",
    ]
    prediction = model.predict().alias("best")
    actual = collect_sorted(
        documents(spark, held_out)
        .select("doc_id", prediction)
        .select("doc_id", "best.*")
    )
    assert [language for _, language, _ in actual] == [
        "de",
        "el",
        "en",
        "el",
        *["und"] * 3,
    ]
    assert all(0 < score <= 1 for *_, score in actual[:4]) and actual[-1][2] == 0


def test_language_model_rejects_more_languages_than_landmarks(spark):
    train_df = spark.range(5).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="5 languages"):
        fit_language_model(train_df, landmarks=4)


def perturb_held_out_data(spark, data_dir, output_dir):
    """Copy the tables, altering held-out labels, sources and partitioning to detect leakage."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    lang = when(recipes.is_language_holdout(), "xx").otherwise(col("lang"))
    docs = docs.withColumns({"lang": lang, "source": lit("other")}).repartition(5)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    quality = when(recipes.is_quality_holdout(), 0).otherwise(col("quality"))
    labels.withColumn("quality", quality).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_predictions_are_accurate_without_data_leakage(
    spark, medium_data, tmp_path, query, truth, is_right
):
    predictions = query(spark, medium_data)
    eval_df = predictions.filter("held_out").join(
        read_corpus_table(spark, medium_data, truth), "doc_id"
    )
    assert eval_df.agg(avg(expr(is_right).cast("int"))).first()[0] > 0.97
    perturbed_dir = perturb_held_out_data(spark, medium_data, tmp_path)
    assert collect_sorted(query(spark, perturbed_dir)) == collect_sorted(predictions)
