"""Tests for the prefix-filtered Jaccard join and connected components against brute force."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foliomill.llm import jaccard
from foliomill.llm.components import find_connected_components
from foliomill.llm.jaccard import SimilarityConfig
from foliomill.sources.scratch import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_table,
    digest,
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
    to_sorted_rows,
)


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts by repeated edits, giving many near-threshold pairs and transitive matches."""
    rng, texts = Random(seed), []
    shared_passage = random_text(rng, 25)
    for _ in range(25):
        cluster = [
            random_text(rng, rng.randint(1, 120))
            + rng.choice(["", f" {shared_passage}"])
        ]
        for _ in range(rng.randint(0, 30)):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster) + " .", rng.randint(0, 2))
            )
        texts += cluster
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_texts(0)
    result_df = jaccard.find_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=15_000
    )
    components = brute_force.components(
        len(texts), brute_force.find_jaccard_pairs(texts)
    )
    assert to_sorted_rows(result_df) == sort_rows(
        (
            n,
            len(brute_force.shingles(text)),
            component_id,
            components.count(component_id),
            n == component_id,
        )
        for n, (text, component_id) in enumerate(zip(texts, components))
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=55)]
)
def test_join_returns_each_similar_pair_once(spark, similarity):
    texts = sorted(set(make_near_duplicate_texts(1)))
    expected_pairs = brute_force.find_jaccard_pairs(
        texts, similarity.words, similarity.percent
    )
    result_df = jaccard.find_similar_pairs(
        documents(spark, enumerate(texts)), similarity
    )
    assert to_sorted_rows(result_df) == sort_rows(
        (*sorted(digest(texts[n]) for n in pair), score)
        for pair, score in expected_pairs.items()
    )


@pytest.fixture
def verified(monkeypatch) -> list:
    """Record the candidate pairs that reach the suffix filter."""
    recorded_pairs = []
    original_verify = jaccard._verified

    def spy_verify(pairs_df, *args):
        recorded_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    return recorded_pairs


def test_near_threshold_cluster_is_resolved_in_multiple_passes(
    spark, verified, monkeypatch
):
    rng = Random(5)
    original = random_text(rng, 150)
    texts = [apply_random_edits(rng, original, rng.randint(2, 4)) for _ in range(700)]
    monkeypatch.setattr(jaccard, "FIRST_EFFORT", 8)
    result_df = jaccard.find_near_duplicates(documents(spark, enumerate(texts)))
    components = brute_force.components(
        len(texts), brute_force.find_jaccard_pairs(texts)
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == dict(
        enumerate(components)
    )
    assert len(verified) == len(set(verified)) < 10 * len(texts)


def test_large_cluster_avoids_all_pairs_verification(spark, verified):
    rng = Random(2)
    original = random_text(rng, 200)
    texts = [f"{apply_random_edits(rng, original, 1)} {n}" for n in range(1_000)]
    texts += [" ".join(original.split()[start : start + 110]) for start in (0, 90)]
    result_df = jaccard.find_near_duplicates(documents(spark, enumerate(texts)))
    expected = {(0, 1_000), (1_000, 1), (1_001, 1)}
    assert set(result_df.select("component_id", "group_size").collect()) == expected
    assert len(verified) == len(set(verified)) < 20 * len(texts)


def test_handles_edge_case_rows(spark):
    eight_words = "a b c d e f g h"
    long_text = random_text(Random(3), 60_000)
    kept_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (6, "two words É"),
        (7, eight_words),
    ]
    kept_rows += [(None, "two words é"), (9, long_text), (6, "same id, other text")]
    dropped_rows = [
        (5, "two\tWORDS"),
        (None, "two words"),
        (8, f"{eight_words} i"),
        (10, f"new {long_text}"),
    ]
    docs_df = documents(spark, [*kept_rows, *dropped_rows, kept_rows[3]])
    result_df = jaccard.find_near_duplicates(docs_df).select(
        "doc_id", "component_id", "kept"
    )
    assert to_sorted_rows(result_df) == sort_rows(
        [(n, n, True) for n, _ in [*kept_rows, kept_rows[3]]]
        + [(5, 4, False), (None, 4, False), (8, 7, False), (10, 9, False)]
    )
    assert to_sorted_rows(jaccard.drop_near_duplicates(docs_df)) == to_sorted_rows(
        make_documents_table(kept_rows)
    )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_bound_never_exceeds_symmetric_difference(x, y):
    bound = jaccard.difference_lower_bound(np.array(sorted(x)), np.array(sorted(y)))
    assert abs(len(x) - len(y)) <= bound <= len(x ^ y)


def test_connected_components_of_chain_and_star_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(500, 999)], (7, 7)]
    rng.shuffle(edges)
    component_by_node = dict(
        find_connected_components(
            create_small_df(session, edges, "a long, b long")
        ).collect()
    )
    assert component_by_node == dict.fromkeys(range(300), 0) | dict.fromkeys(
        range(500, 1_000), 500
    )
