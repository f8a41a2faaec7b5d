"""Tests for the shuffle between blocks and shards, with and without intermediate merge stages."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pytest import approx

from foliomill.llm import blocks
from foliomill.llm.arrays import mix_hash64
from foliomill.llm.blocks import Blocks, ShardedLookup, MergedRequests, unpack_responses
from foliomill.llm.jaccard import find_near_duplicates
from foliomill.llm.lm_scoring import score_documents
from foliomill.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
    to_sorted_rows,
)


@pytest.fixture(scope="module")
def numbers() -> list[list[int]]:
    """Lists of random integers that all contain 0, making it a hot key."""
    rng = Random(0)
    return [[0, *rng.choices(range(1, 3_000), k=12)] for _ in range(400)]


@pytest.fixture(scope="module")
def numbered(spark, numbers) -> Blocks:
    texts = [" ".join(map(str, values)) for values in numbers]
    return Blocks.of(documents(spark, enumerate(texts)).select("text"), 1_000)


@pytest.fixture
def corpus(monkeypatch) -> list[str]:
    """Texts that span enough small blocks to need two merge stages. A third share one passage."""
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    rng = Random(1)
    shared_passage = random_text(rng, 30)
    texts = [None, ""]
    for i in range(150):
        text = random_text(rng, rng.randint(1, 70)) + (
            f" {shared_passage}" if i % 3 == 0 else ""
        )
        texts += [text, apply_random_edits(rng, text, i % 4)]
    return texts


@pytest.mark.parametrize("fan_in", [4, 10, 1_000])
def test_totals_are_independent_of_fan_in(numbered, numbers, monkeypatch, fan_in):
    def count_by_hash(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        items = np.array(" ".join(rows["text"].to_pylist()).split(), np.int64)
        hashes, first_indices, counts = np.unique(
            mix_hash64(items.astype(np.uint64)), True, False, True
        )
        return hashes, counts, items[first_indices]

    def build_result(rows: pa.Table, responses: pa.Table) -> pa.Table:
        items = count_by_hash(rows)[2]
        return pa.table(
            {"item": items, "total": unpack_responses(responses, len(items))}
        )

    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    totals = numbered.totals(
        lambda rows: count_by_hash(rows)[:2], blocks_per_shard=1, at_least=2
    )
    result_df = numbered.map(build_result, "item long, total long", totals).distinct()
    counts = Counter(item for values in numbers for item in values)
    assert to_sorted_rows(result_df) == sort_rows(
        (item, n * (n > 1)) for item, n in counts.items()
    )


@pytest.mark.parametrize("fan_in", [4, 10])
def test_hot_key_requests_per_task_are_bounded_by_fan_in(numbered, monkeypatch, fan_in):
    def build_requests(rows: pa.Table) -> tuple[np.ndarray, dict]:
        return np.array([2**63], np.uint64), {"crowd": np.array([1])}

    def max_request_count(crowd: np.ndarray) -> np.ndarray:
        return np.full(len(crowd), max(*crowd, len(crowd)))

    def merge_requests(routes: np.ndarray, crowd: np.ndarray) -> MergedRequests:
        arrays = {"crowd": max_request_count(crowd)[:1]}
        return MergedRequests(
            routes[:1], arrays, lambda response: response.repeat(len(crowd))
        )

    def build_result(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table({"crowd": unpack_responses(responses, 1)})

    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    lookup = ShardedLookup({"crowd": np.int64}, max_request_count, merge_requests)
    responses = numbered.ask(build_requests, lookup, numbered.count)
    [(max_requests,)] = to_sorted_rows(
        numbered.map(build_result, "crowd long", responses).distinct()
    )
    assert 1 < max_requests <= fan_in < numbered.count / 4


def test_substring_dedup_with_merge_stages(spark, corpus):
    rows = list(zip(Random(2).choices(range(1_000), k=len(corpus)), corpus))
    result_df = remove_duplicate_substrings(
        documents(spark, rows), block_bytes=3_000, hot_anchor=50
    )
    assert to_sorted_rows(result_df.select("doc_id", "kept")) == sort_rows(
        (
            doc_id,
            np.frombuffer((text or "").encode(), np.uint8)[~duplicate_mask].tobytes(),
        )
        for (doc_id, text), duplicate_mask in zip(
            rows, brute_force.duplicate_byte_masks(rows)
        )
    )


def test_near_duplicates_with_merge_stages(spark, corpus):
    result_df = find_near_duplicates(
        documents(spark, enumerate(corpus)), block_bytes=3_000
    )
    components = brute_force.components(
        len(corpus), brute_force.find_jaccard_pairs(corpus)
    )
    assert to_sorted_rows(result_df.select("doc_id", "component_id")) == sort_rows(
        enumerate(components)
    )


def test_unigram_scores_with_merge_stages(spark, corpus):
    docs_df = documents(spark, enumerate(corpus))
    result_df = score_documents(docs_df, col("doc_id") % 7 == 0, block_bytes=3_000)
    expected = brute_force.unigram_scores(
        corpus, [n % 7 == 0 for n in range(len(corpus))]
    )
    scores = sorted(result_df.select("doc_id", "base_score").collect())
    assert [score for _, score in scores] == approx([row[-1] for row in expected])
