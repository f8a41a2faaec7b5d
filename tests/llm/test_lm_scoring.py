"""Tests for the context-mixing language model and the unigram baseline."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from foliomill.llm import context_mixing as mixing
from foliomill.llm import lm_scoring
from tests.llm import brute_force
from tests.llm.corpora import documents, random_text

RANDOM = Random(0)
TEXTS = [random_text(RANDOM, 150) for _ in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.fit_context_model(documents(spark, enumerate(TEXTS[:180])))


def bits_of(texts, model, mixer=None) -> np.ndarray:
    counters, mixer = model.counters.value, mixer or model.mixer
    return mixing.compute_code_lengths(
        pa.array(texts), lambda ngrams: mixing.terms_of(counters, ngrams, mixer)
    )


def context_byte_pairs(text: str) -> list[tuple[list[bytes], int]]:
    data = b"\xff" * 4 + text.encode().lower() + b"\xff"
    return [
        ([data[pos - n : pos] for n in mixing.CONTEXT_ORDERS], data[pos])
        for pos in range(4, len(data))
    ]


def count_bit_prefixes(texts: list[str]) -> Counter:
    """Count (context, bit prefix of the next byte) pairs. Prefixes are encoded with a leading 1 bit."""
    return Counter(
        (context, (256 + byte) >> shift)
        for text in texts
        for contexts, byte in context_byte_pairs(text)
        for context in contexts
        for shift in range(8)
    )


def reference_code_length(text: str, counts: Counter, mixer: mixing.Mixer) -> float:
    """Compute the code length in bits sequentially, predicting each bit before reading it as a decoder must."""
    term_weights = np.ones(3)
    gradient = np.zeros(3)
    total_bits = 0.0
    for pos, (contexts, byte) in enumerate(context_byte_pairs(text)):
        for bit_pos in range(8):
            prefix = (256 + byte) >> (8 - bit_pos)
            zeros = np.array([counts[context, 2 * prefix] for context in contexts])
            ones = np.array([counts[context, 2 * prefix + 1] for context in contexts])
            confidence = (zeros + ones > 0).sum() + (
                zeros + ones >= mixing.HIGH_COUNT_THRESHOLD
            ).sum()
            log_odds = np.log((ones + mixing.PRIOR) / (zeros + mixing.PRIOR))
            terms = mixer.weights[:, 8 * confidence + bit_pos] * log_odds
            knots = mixer.corrections.reshape(256, -1)[prefix]
            correction = np.interp(terms.sum(), np.arange(-12, 13), knots)
            terms = np.array([terms[:3].sum(), terms[3:].sum(), correction])
            p_one = 1 / (1 + math.exp(-term_weights @ terms))
            bit = byte >> (7 - bit_pos) & 1
            total_bits -= math.log2(p_one if bit else 1 - p_one)
            gradient += (bit - p_one) * terms
        if (pos + 1) % mixing.STRIDE == 0:
            term_weights = term_weights + mixing.TEXT_RATE * gradient.clip(-50, 50)
            gradient = np.zeros(3)
    return total_bits


def test_batched_code_lengths_match_bitwise_reference(model):
    texts = [TEXTS[-1], "", "K" * 63, "Xq7 ünseen #" * 20, TEXTS[0][:64]]
    counts = count_bit_prefixes(TEXTS[:180])
    expected = [reference_code_length(text, counts, model.mixer) for text in texts]
    assert bits_of(texts, model) == approx(expected, rel=1e-4)


def test_counters_include_every_training_bit(model):
    n_bytes = sum(len(text.encode()) + 1 for text in TEXTS[:180])
    assert model.counters.value.before[-1] == n_bytes * len(mixing.CONTEXT_ORDERS)
    counts = count_bit_prefixes(TEXTS[:180])
    pairs = context_byte_pairs(f"{TEXTS[0]} Xq7 {TEXTS[-1]}")
    ngrams = [int.from_bytes(contexts[-1]) << 8 | byte for contexts, byte in pairs]
    for actual, (contexts, byte) in zip(
        model.counters.value.seen(np.array(ngrams, "u8")), pairs
    ):
        paths = [
            [(256 + byte) >> (7 - bit_pos) ^ flip for bit_pos in range(8)]
            for flip in (0, 1)
        ]
        assert actual.tolist() == [
            [[counts[c, p] for p in path] for path in paths] for c in contexts
        ]


@pytest.mark.parametrize("max_bytes", [lm_scoring.MAX_BROADCAST_BYTES, 0])
def test_context_counts_do_not_collide_on_high_entropy_corpus(
    spark, monkeypatch, max_bytes
):
    # Synthetic random text, so nearly every high-order context is unique.
    rng = Random(2)
    texts = [bytes(rng.choices(range(32, 127), k=500)).decode() for _ in range(60)]
    mixer = lm_scoring.fit_context_model(documents(spark, enumerate(texts[3:]))).mixer
    monkeypatch.setattr(lm_scoring, "MAX_BROADCAST_BYTES", max_bytes)
    scored = lm_scoring.score_documents(
        documents(spark, enumerate(texts)), col("doc_id") < 3
    )
    counts = count_bit_prefixes(texts[3:])
    expected = [reference_code_length(text, counts, mixer) / 501 for text in texts[:5]]
    assert [row.bits_per_byte for row in sorted(scored.collect())[:5]] == approx(
        expected, rel=1e-4
    )


def test_scores_are_unchanged_when_counters_exceed_broadcast_limit(spark, monkeypatch):
    rows = [
        *enumerate(["Xq7 ünseen", None, "", "\x00" * 9, *TEXTS[:40]]),
        (4, TEXTS[0]),
    ]
    docs = documents(spark, rows)
    held_out = col("doc_id") % 7 == 0
    expected = sorted(lm_scoring.score_documents(docs, held_out, 9_000).collect())
    monkeypatch.setattr(lm_scoring, "MAX_BROADCAST_BYTES", 4_000)
    monkeypatch.setattr(lm_scoring, "ROWS_PER_STRIPE", 20)
    counters = lm_scoring.fit_context_model(docs).counters.value
    assert counters.keys.nbytes + counters.before.nbytes <= 4_000
    assert (
        sorted(lm_scoring.score_documents(docs, held_out, 9_000).collect()) == expected
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    [row] = lm_scoring.score_documents(
        documents(spark, [(1, "ka lo")]), lit(True)
    ).collect()
    assert row.bits_per_byte == approx(8)


def test_training_and_online_adaptation_reduce_code_length(model, monkeypatch):
    unseen = TEXTS[180:]
    out_of_domain = [random_text(Random(1), 2_000, "ak ol im en us")]
    assert (
        bits_of(unseen, model).sum()
        < bits_of(unseen, model, mixing.Mixer.untrained()).sum()
    )
    adapted_bits = bits_of(out_of_domain, model)
    monkeypatch.setattr(mixing, "TEXT_RATE", 0)
    assert adapted_bits < 0.9 * bits_of(out_of_domain, model)


def test_code_length_is_independent_of_batching_and_chunk_size(model, monkeypatch):
    long_text = " ".join(TEXTS) * 6
    batched_bits = bits_of([TEXTS[-1], long_text, TEXTS[-2]], model)
    monkeypatch.setattr(mixing, "PART_GRAMS", 600)
    assert batched_bits == approx(
        [bits_of([text], model)[0] for text in (TEXTS[-1], long_text, TEXTS[-2])]
    )


def test_scores_edge_case_rows_across_multiple_blocks(spark):
    edge_cases = [
        None,
        "",
        " \t\n",
        "KA\x0bka\xa0É é",
        "a\x00 a",
        "x" * 99 + " " + "x" * 98,
        "z#9 " * 50,
    ]
    rows = [
        (n, text, "held" if n % 4 == 2 else None)
        for n, text in enumerate(edge_cases + TEXTS[:60])
    ]
    rows += [rows[8], rows[8], (9, " ".join(TEXTS), None), (None, TEXTS[70], None)]
    scored = lm_scoring.score_documents(
        documents(spark, rows), col("lang") == "held", 9_000
    )
    scored = sorted(scored.collect(), key=lambda row: (str(row.doc_id), row.n_tokens))

    held_out = [row[2] == "held" for row in rows]
    baseline = brute_force.unigram_scores([row[1] for row in rows], held_out)
    expected = [
        (row[0], is_held_out, *stats)
        for row, is_held_out, stats in zip(rows, held_out, baseline)
    ]
    expected.sort(key=lambda row: (str(row[0]), row[2]))
    assert [row[:5] for row in scored] == [row[:5] for row in expected]
    assert [row.base_score for row in scored] == approx(
        [row[5] for row in expected], rel=1e-12
    )

    assert all(-math.inf < row.score < 0 for row in scored)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert bits_per_byte[10] < 2 and bits_per_byte[6] > 5
