"""Tests for deep-shallow suffix sorting and suffix-array substring deduplication."""

from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm import queries
from foliomill.llm.suffix_dedup import remove_duplicate_substrings
from foliomill.llm.suffix_sort import group_with_blind_trie, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    digest,
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
    to_sorted_rows,
    write_corpus,
)

BYTE_FRAGMENTS = st.sampled_from(
    [b"\x00", b"\xff", b"a", b"a" * 17, b"abcdefghijklmnopqrst"]
)


@settings(deadline=None)
@given(
    st.lists(BYTE_FRAGMENTS, max_size=40).map(b"".join), st.sampled_from([16, 21, 50])
)
def test_suffixes_are_sorted_and_grouped(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffix_array, group_bounds = build_suffix_array(
        np.frombuffer(text, np.uint8), starts, depth
    )
    actual = [
        [text[pos : pos + depth] for pos in suffix_array[lo:hi]]
        for lo, hi in pairwise(group_bounds)
    ]
    assert sorted(suffix_array) == list(starts)
    expected = sorted(text[pos : pos + depth] for pos in starts)
    assert actual == [list(group) for _, group in groupby(expected)]


@given(st.lists(st.text("abé", min_size=4, max_size=4), min_size=1))
def test_blind_trie_sorts_and_groups_strings(texts):
    strings = [text.encode("latin-1") for text in texts]
    leaves = [
        [strings[index] for index in leaf] for leaf in group_with_blind_trie(strings)
    ]
    assert leaves == [list(group) for _, group in groupby(sorted(strings))]


def mask_to_spans(mask: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]


def remove_masked_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


@pytest.mark.parametrize(("length", "hot_anchor"), [(50, 10), (23, 10**6)])
def test_deduplication_matches_brute_force_across_multiple_blocks(
    spark, length, hot_anchor
):
    rng = Random(length)
    passage = random_text(rng, 40)
    texts = [random_text(rng, 80), "ab" * 300, "x" + "ba" * 40]
    for _ in range(200):
        parts = [
            random_text(rng, 9),
            passage,
            apply_random_edits(rng, rng.choice(texts), 3)[:900],
        ]
        texts.append(" ".join(rng.sample(parts, rng.randint(1, 3))) + ".")
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    actual = remove_duplicate_substrings(
        documents(spark, rows), length, 6_000, hot_anchor
    )
    assert to_sorted_rows(actual) == sort_rows(
        (doc_id, len(mask), mask_to_spans(mask), remove_masked_bytes(text, mask))
        for (doc_id, text), mask in zip(
            rows, brute_force.duplicate_byte_masks(rows, length)
        )
    )


def test_repeated_passages_report_handles_edge_case_rows(spark, tmp_path):
    rng = Random(0)
    first, second, third = ("".join(rng.choices("abcdefgh", k=60)) for _ in range(3))
    long_text = random_text(rng, 40_000)
    rows = [(1, None), (2, ""), (3, first), (3, first), (3, f"{first}!"), (None, first)]
    rows += [
        (4, first[:49]),
        (5, first[:50]),
        (6, first[10:]),
        (7, second * 3),
        (None, third),
    ]
    rows += [
        (8, third[:30]),
        (9, third[30:]),
        (10, third),
        (11, long_text),
        (12, f"é{long_text[:-5]}é"),
    ]
    rows += [(13, "ab" * 150_000), (14, "ba" * 99)]
    report = queries.repeated_passages(spark, write_corpus(tmp_path, rows))
    expected = [
        (
            doc_id,
            len(mask),
            int(mask.sum()),
            len(mask_to_spans(mask)),
            digest(remove_masked_bytes(text, mask)),
        )
        for (doc_id, text), mask in zip(rows, brute_force.duplicate_byte_masks(rows))
    ]
    assert [row[0] for row in expected if row[2]] == [5, 6, 12, 14]
    assert to_sorted_rows(report) == sort_rows(expected)
