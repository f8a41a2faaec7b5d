"""Brute-force reference implementations of the corpus operators, not intended to scale."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_CONFIDENCE_SECRET_PATTERNS = [
    ("assign", re.compile(SECRET_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def words(text: str | None) -> list[bytes]:
    return WORD_PATTERN.findall((text or "").encode().lower())


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    tokens = words(text)
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    return {tuple(tokens[start : start + length]) for start in starts}


def find_jaccard_pairs(
    texts: Sequence, length: int = 5, threshold_pct: int = 80
) -> dict[tuple, float]:
    shingle_sets = [shingles(text, length) for text in texts]
    similarities = {}
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if x and y and 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y)):
            overlap = len(x & y)
            if 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap):
                similarities[a, b] = overlap / (len(x) + len(y) - overlap)
    return similarities


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    groups = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            for node in merged:
                groups[node] = merged
    return [min(group) for group in groups]


def duplicate_byte_masks(docs: Sequence[tuple], length: int = 50) -> list[np.ndarray]:
    """Return a mask of duplicated bytes for each (id, text) pair.

    A byte is duplicated if it is part of a ``length``-byte substring that also occurs in a
    document with a lower id.
    """
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_ids = {}
    for doc_id, text in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for offset in range(len(text) - length + 1):
            min_doc_ids.setdefault(text[offset : offset + length], doc_id)
    masks = [np.zeros(len(text), bool) for _, text in encoded_docs]
    for (doc_id, text), mask in zip(encoded_docs, masks, strict=True):
        for offset in range(len(text) - length + 1):
            if (
                doc_id is not None
                and min_doc_ids[text[offset : offset + length]] < doc_id
            ):
                mask[offset : offset + length] = True
    return masks


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_SECRET_PATTERNS
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def unigram_scores(texts: Sequence, held_out: Sequence[bool]) -> list[tuple]:
    """Score each text with an add-one smoothed unigram model.

    Each result is (token count, in-vocabulary token count, training token count, log10 probability).
    """
    tokenized = [[*words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    denominator = total + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        )
        for tokens in tokenized
    ]


def cosine_adjacency_matrix(
    vectors: np.ndarray, labels: np.ndarray, threshold: float = 0.98
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    return adjacency & ~np.eye(len(vectors), dtype=bool)
