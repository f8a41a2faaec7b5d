"""Tests for the ordinal regression model of toxicity severity. All toxic terms are made-up words."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from foliomill.llm import queries, toxicity
from foliomill.sources.scratch import create_small_df
from tests.compare import as_pandas
from tests.llm.corpora import (
    make_documents_table,
    documents,
    random_text,
    to_sorted_rows,
)

# Indexed by severity grade, 0 to 3.
TOXIC_WORDS = [("", ""), ("dwelp", "snarf"), ("grobble", "wretz"), ("zorgäl", "kruxx")]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    grades = rng.choices(range(4), (6, 2, 1, 1), k=800)
    texts = [
        f"{random_text(rng, 20)} {rng.choice(TOXIC_WORDS[grade])}" for grade in grades
    ]
    labels = [
        *enumerate(grades),
        (None, 3),
        (1, None),
        (9_999, 2),
        (grades.index(3), 0),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "dwelp"), (0, texts[0])])
    return toxicity.fit_severity_model(
        docs, create_small_df(spark, labels, "doc_id long, grade int")
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 2.5, 4.0])
    thresholds = np.array([1.0, 2.5, 5.0])
    features = rng.random((40_000, 4)) < 0.3
    levels = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    fitted = toxicity.fit_cumulative_logit(
        *np.nonzero(features), levels, 4, penalty=0.1
    )
    assert np.concatenate(fitted) == approx([*weights, *thresholds], abs=0.1)


def test_grades_share_weights_and_have_ordered_thresholds(spark, model):
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    texts = [f"Some “{words[0].upper()}”, indeed." for words in TOXIC_WORDS]
    graded = toxicity.grade_toxicity(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert [row.grade for row in graded] == [0, 1, 2, 3]
    assert [row.severity for row in graded] == approx([0, 1, 2, 3], abs=0.15)
    assert [row.toxic for row in graded] == [False, True, True, True]


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    # Synthetic data: each text has one unique word, and each toxic term appears in three texts.
    unique_words = [
        "".join(letters) for letters in product("abcdefghijklmnop", repeat=4)
    ]
    toxic_terms = [f"zorg{word}" for word in unique_words[:2_200]]
    toxic_texts = [
        f"{word} {term}" for word, term in zip(unique_words, toxic_terms * 3)
    ]
    docs = documents(spark, enumerate(toxic_texts + unique_words[len(toxic_texts) :]))
    labels = docs.select("doc_id", (col("doc_id") < len(toxic_texts)).alias("grade"))
    model = toxicity.fit_severity_model(docs, labels)
    unseen_docs = documents(
        spark, enumerate(f"what a {word}" for word in [*toxic_terms, "day"])
    )
    assert to_sorted_rows(toxicity.drop_toxic(unseen_docs, model).select("text")) == [
        ("what a day",)
    ]


def test_drop_toxic_handles_edge_case_rows(spark, model):
    long_text = random_text(Random(1), 400_000, "pa ri do")
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "kind words"),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = documents(spark, [*clean_rows, (5, f"{long_text} kruxx"), (None, "snarf!")])
    assert to_sorted_rows(toxicity.drop_toxic(docs, model)) == to_sorted_rows(
        make_documents_table(clean_rows)
    )


@pytest.mark.parametrize(("split_into", "recall"), [(1, 0.8), (3, 0.85)])
def test_holdout_recall_and_false_positive_rate(spark, larger_dir, split_into, recall):
    docs = queries.read_documents(spark, larger_dir)
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet").withColumnRenamed(
        "toxic", "grade"
    )
    held_out = col("doc_id") % 4 == 0
    model = toxicity.fit_severity_model(docs, labels.where(~held_out), split_into)
    assert len(model.thresholds) == split_into
    graded = toxicity.grade_toxicity(docs.join(labels.where(held_out), "doc_id"), model)
    rows = as_pandas(graded.select("doc_id", "toxic").join(labels, "doc_id"))
    # Many garbled texts are labelled toxic but contain no toxic term, so also check recall without them.
    assert rows.toxic[(rows.grade == 1) & (rows.quality == 1)].mean() > 0.9
    assert rows.toxic[rows.grade == 1].mean() > recall
    assert rows.toxic[rows.grade == 0].mean() < 0.01
