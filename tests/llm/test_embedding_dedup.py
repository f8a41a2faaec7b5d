"""Tests for the pivot-permutation index against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from foliomill.llm import embedding_dedup
from foliomill.llm.embedding_dedup import (
    UNPARTITIONED,
    PivotIndexConfig,
    find_embedding_duplicates,
)
from foliomill.sources.scratch import create_small_df
from tests.compare import as_pandas
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, to_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int, node string, kept string"


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(1_500, 64))
    # Add pairs on both sides of the threshold, a cluster with a third of all rows, and exact duplicates.
    neighbors = originals[:600] + rng.normal(size=(600, 64)) * rng.uniform(
        0.15, 0.23, (600, 1)
    )
    cluster = originals[700] + rng.normal(size=(1_100, 64)) * 0.12
    vectors = np.vstack([originals, neighbors, cluster, originals[800:850]])
    labels = (
        np.concatenate(
            [np.arange(1_500), np.arange(600), [700] * 1_100, range(800, 850)]
        )
        % 3
    )
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    result = find_embedding_duplicates(
        spark.createDataFrame(table), index=PivotIndexConfig(slice_rows=300)
    )
    result = as_pandas(result).sort_values("vec_id")

    adjacency = brute_force.cosine_adjacency_matrix(vectors, labels)
    degrees = result.n_links.to_numpy()
    expected_degrees = adjacency.sum(axis=1)
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.98 * expected_degrees.sum()
    assert degrees[:600].sum() >= 0.98 * expected_degrees[:600].sum() > 200
    components = brute_force.components(
        len(vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    assert (result.component_id >= components).all()
    assert (result.component_id == components).mean() > 0.995
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_partitioning_long_posting_lists_preserves_results(spark, monkeypatch):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1_500, 48))
    vectors = np.vstack(
        [originals + rng.normal(size=originals.shape) * 0.13 for _ in range(3)]
    )
    columns = {"vec_id": range(len(vectors)), "embedding": list(vectors)}
    embeddings_df = spark.createDataFrame(pa.table(columns)).withColumn("label", lit(0))
    partitioned_counts = []
    original_divide_lists = embedding_dedup._divide_lists

    def spy_divide_lists(*args):
        postings_df = original_divide_lists(*args)
        partitioned_counts.append(
            postings_df.where(col("second") != UNPARTITIONED).count()
        )
        return postings_df

    monkeypatch.setattr(embedding_dedup, "_divide_lists", spy_divide_lists)
    configs = [
        PivotIndexConfig(min_shared=10, slice_rows=n_rows) for n_rows in (10_000, 60)
    ]
    baseline, partitioned = (
        to_sorted_rows(find_embedding_duplicates(embeddings_df, index=config))
        for config in configs
    )
    assert partitioned_counts[0] == 0 and partitioned_counts[1] > len(vectors)
    assert partitioned == baseline and sum(row[1] for row in baseline) > len(vectors)


def test_handles_edge_case_rows(spark):
    unit_y = [0.0, 1.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [0.0, math.inf],
    ] * 2
    rows = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, unit_y, None),
        (2, unit_y, None),
        (None, unit_y, 1),
        (3, unit_y, 2),
        (4, [*unit_y, 0.0], 1),
    ]
    rows += [
        (5, unit_y, 1),
        (5, unit_y, 1),
        (6, [1e299, 1e300], 1),
        (7, [0.0, -1e-320], 1),
    ]
    rows += [(None, unit_y, 3)]
    result_df = find_embedding_duplicates(
        create_small_df(spark, [(*row, "x", "y") for row in rows], SCHEMA)
    )
    singletons = [(n, 0, n, True) for n in (1, 2, 3, 4, 7, *range(20, 32))]
    duplicates = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (6, 3, 5, False),
        (None, 3, 5, False),
    ]
    assert to_sorted_rows(result_df) == sort_rows(
        [*singletons, *duplicates, (None, 0, None, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_small_df(spark, [], SCHEMA)).collect() == []
