"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm import bpe, queries
from foliomill.sources.scratch import create_small_df
from tests.llm.corpora import (
    digest,
    documents,
    sort_rows,
    random_text,
    to_sorted_rows,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'", "a", "1", "é"]
)


def make_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_FRAGMENTS | st.characters(exclude_categories=["Cs", "Cn"])
        ).map("".join)
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_with_out_of_order_merge_ranks(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 20)
    shuffled_vocab = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(tokens)}, r"[ab]+|."
    )
    texts = ["".join(rng.choices("ab ", (9, 6, 1), k=length)) for length in range(120)]
    assert shuffled_vocab.encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(shuffled_vocab), texts)
    )


def test_rank_queue_pops_buckets_in_rank_order():
    queue = bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, bpe.NONE_SENTINEL, 4096, 64]), np.arange(5))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (64, [1, 4])
    queue.push(np.array([0]), np.array([9]))
    assert [queue.pop()[0] for _ in range(3)] == [0, 4096, 299_999] and not queue


def test_round_trip_report_handles_edge_cases_and_long_pre_tokens(
    spark, tmp_path, expected_ids
):
    rng = Random(0)
    long_word = random_text(rng, 8_000).replace(" ", "")
    texts = [None, "", "<|endoftext|>", "a" * 30_001, " " * 9_000 + "x", long_word]
    rows = [*enumerate(texts), (None, random_text(rng, 60_000)), (2, texts[2])]

    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_ids = expected_ids(text or "")
        return (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(text),
        )

    report_df = queries.bpe_round_trip(spark, write_corpus(tmp_path, rows))
    assert to_sorted_rows(report_df) == sort_rows(
        make_expected_row(*row) for row in rows
    )


def test_encode_and_decode_as_separate_steps(spark, vocabulary):
    encoded_df = bpe.encode(documents(spark, [(1, "Grüße 😀")]), vocabulary).select(
        "token_ids"
    )
    nulls_df = create_small_df(spark, [(None,), ([None],)], "token_ids array<int>")
    decoded_df = bpe.decode(encoded_df.union(nulls_df), vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == [
        "Grüße 😀".encode(),
        b"",
        b"",
    ]


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    # The invalid 0xFF byte is synthetic test data.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        bpe.encode_and_decode(invalid_utf8_df, vocabulary).first().decoded
        == "a\ufffdb".encode()
    )
