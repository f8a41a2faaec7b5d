"""Tests for resampling sources to match target mixture weights."""

import re
from collections import Counter

import pytest
from pytest import approx

from foliomill.llm import queries
from foliomill.llm.source_mixing import MixConfig, mix_sources, plan_mix, source_targets
from tests.compare import as_pandas, assert_same_rows, run_reference_sql
from tests.llm.corpora import documents, capture_query_plan


def test_sizes_and_targets_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql("source_targets", sample_dir)
    assert_same_rows(
        queries.source_mix(spark, sample_dir).select(expected.column_names), expected
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    # With a 1,500-word budget, B hits its cap first, and its excess pushes b over its cap.
    # The remaining sources split the rest 1:3:1.
    sizes = {"B": 10, "a": 200, "b": 190, "é": 400, None: 200}
    docs = documents(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    targets = dict(
        source_targets(docs, queries.DEFAULT_MIX_CONFIG)
        .select("source", "target")
        .collect()
    )
    assert targets == approx({"B": 20, "a": 220, "b": 380, "é": 660, None: 220})


def test_sampling_approximates_targets_and_is_deterministic(spark, capsys):
    docs = spark.range(30_000).selectExpr(
        "nullif(id, id - id % 2) AS doc_id",
        "repeat(concat(id, ' '), int(1 + id % 7)) AS text",
        "string(least(id % 9, 4)) AS source",
    )
    mix_plan = plan_mix(docs, queries.DEFAULT_MIX_CONFIG).drop("row")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capture_query_plan(mix_plan, capsys)
    )
    assert_same_rows(
        plan_mix(docs.repartition(3), queries.DEFAULT_MIX_CONFIG).drop("row"), mix_plan
    )
    rows = as_pandas(mix_plan)
    assert ((rows.copies - rows.rate).abs() < 1).all() and rows.copies.max() == 2
    sampled_sizes = (rows.copies * rows["size"]).groupby(rows.source).sum()
    assert list(sampled_sizes) == approx(
        list(rows.groupby("source").target.first()), rel=0.03
    )


def test_edge_case_rows_are_emitted_unchanged(spark):
    upsampled_rows = [
        (1, "a b", None, None),
        (None, "c", None, None),
        (2, None, None, None),
    ]
    upsampled_rows += [upsampled_rows[0], (3, "w " * 200_000, None, None)]
    docs = documents(
        spark,
        [*upsampled_rows, (4, "no weight", None, "other"), (5, "", None, "wordless")],
    )
    mixed = mix_sources(
        docs, MixConfig({None: 1, "wordless": 1}, budget=5, max_repeats=2)
    )
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(
        documents(spark, upsampled_rows * 2).collect()
    )


def test_mix_config_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
