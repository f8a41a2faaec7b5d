"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

The distinct pre-tokens of a batch are stored as linked lists of single bytes. Each mergeable
adjacent pair is queued in the bucket for its rank. Find-first-set over a hierarchy of bitmaps gives
the lowest non-empty bucket, which is merged in one vectorized step, skipping entries invalidated by
earlier merges. The cost is linear in the number of bytes, regardless of pre-token length.

Token ids match those produced by tiktoken for the same ranks and pattern.
"""

import base64
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliomill.llm.arrays import (
    MB,
    SPACE,
    to_binary_column,
    flat_bytes,
    to_list_column,
    lengths_to_offsets,
    run_offsets,
    slices,
)
from foliomill.llm.columns import valid_utf8_text, sliced_udf, with_struct_fields

# Matches English contractions; letters, digits or symbols after an optional space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SLICE_BYTES = 18 * MB
NONE_SENTINEL = -1


class RankQueue:
    """Bucket queue of positions by rank. A hierarchical bitmap tracks the non-empty buckets."""

    def __init__(self, n_ranks: int) -> None:
        self.buckets: dict[int, bytearray] = {}
        self.levels = [[0] * ((n_ranks + 63) // 64)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * ((len(self.levels[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NONE_SENTINEL`` ranks."""
        order = ranks.argsort()
        ranks = ranks[order]
        packed = positions[order].astype(np.int32).tobytes()
        runs = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise((4 * runs).tolist())
        ):
            if rank in self.buckets:
                self.buckets[rank] += packed[start:end]
            elif rank != NONE_SENTINEL:
                self.buckets[rank] = bytearray(packed[start:end])
                self._mark(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.frombuffer(self.buckets.pop(rank), np.int32)

    def _mark(self, index: int) -> None:
        for level in self.levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self.levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break


class Vocabulary:
    """BPE vocabulary and pre-tokenization pattern. A token's rank is also its id."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.size = max(by_rank) + 1
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pairs, self.pair_ranks = np.array(
            [*merges, (2**62, NONE_SENTINEL)]
        ).T.copy()

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NONE_SENTINEL`` if it cannot merge."""
        pair_keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NONE_SENTINEL
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.pattern != SPLIT_PATTERN:
            return self._split_and_encode(texts)
        return _encode_deduplicated(self._split_and_encode, *_split_into_words(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        parts = [self._join_tokens(chunk) for chunk in slices(ids, MB // 4)]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    def _join_tokens(self, ids: pa.Array) -> pa.Array:
        data, token_offsets = flat_bytes(self.tokens.take(ids.flatten()))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return to_binary_column(data, token_offsets[lengths_to_offsets(lengths)])

    def _split_and_encode(self, texts: pa.Array) -> pa.Array:
        split = regex.compile(self.pattern).findall
        list_type = pa.list_(pa.binary())
        matches = [
            pa.array(map(split, chunk.to_pylist()), list_type)
            for chunk in slices(texts, MB // 16)
        ]
        pieces = pa.chunked_array(matches, list_type).combine_chunks()
        flat = pa.chunked_array([pieces.values])
        return _encode_deduplicated(
            self._encode_pieces, flat, pieces.offsets.to_numpy()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token. Exact vocabulary matches skip merging."""
        exact_ids = pc.index_in(pieces, self.tokens)
        singletons = to_list_column(
            exact_ids.fill_null(NONE_SENTINEL), np.arange(len(pieces) + 1)
        )
        unmatched = pc.if_else(exact_ids.is_null(), pieces, b"")
        return pc.if_else(
            exact_ids.is_null(),
            _TokenLinkedLists(self, *flat_bytes(unmatched)).merge_all(),
            singletons,
        )


class _TokenLinkedLists:
    """Pre-tokens as doubly linked lists of tokens that share a sentinel node at the last index."""

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.rank_of = vocabulary.rank_of
        self.offsets = offsets
        end = len(data)
        self.tokens = np.append(vocabulary.byte_ids[data], np.int32(NONE_SENTINEL))
        self.following = np.arange(1, end + 2, dtype=np.int32)
        self.preceding = np.arange(-1, end, dtype=np.int32)
        self.following[offsets - 1] = self.preceding[offsets] = end
        self.ranks = np.full(end + 1, NONE_SENTINEL, np.int32)
        self.queue = RankQueue(vocabulary.size)
        for start in range(0, end, MB // 8):
            self._enqueue(np.arange(start, min(start + MB // 8, end)))

    def merge_all(self) -> pa.Array:
        while self.queue:
            rank, queued = self.queue.pop()
            positions = np.sort(queued[self.ranks[queued] == rank])
            if len(positions):
                self._merge(rank, self._due(rank, positions))
        remaining = np.flatnonzero(self.tokens != NONE_SENTINEL)
        return to_list_column(
            self.tokens[remaining], remaining.searchsorted(self.offsets)
        )

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that sequential, leftmost-first BPE would merge next."""
        piece_ids = self.offsets.searchsorted(positions, "right")
        if (piece_ids[1:] != piece_ids[:-1]).all():
            return positions
        prev_pos = self.preceding[positions]
        next_pos = self.following[self.following[positions]]
        left_ranks = self.rank_of(np.append(self.tokens[prev_pos], rank), rank)
        new_ranks = np.append(left_ranks, self.rank_of(rank, self.tokens[next_pos]))
        if ((new_ranks != NONE_SENTINEL) & (new_ranks < rank)).any():
            # A merge would create a higher-priority pair, so requeue all but each pre-token's first.
            first_indices = run_offsets(piece_ids)[:-1]
            self._enqueue(np.delete(positions, first_indices))
            return positions[first_indices]
        # Where pairs overlap, as in a run of the same character, merge every other one.
        indices = np.arange(len(positions))
        overlaps = np.append(False, prev_pos[1:] == positions[:-1])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_pos = self.following[positions]
        next_pos = self.following[right_pos]
        self.tokens[positions] = rank
        self.tokens[right_pos] = self.ranks[right_pos] = NONE_SENTINEL
        self.following[positions], self.preceding[next_pos] = next_pos, positions
        prev_pos = self.preceding[positions]
        self._enqueue(
            np.concatenate(
                [positions, prev_pos[:1], prev_pos[1:][prev_pos[1:] != positions[:-1]]]
            )
        )

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self.rank_of(
            self.tokens[positions], self.tokens[self.following[positions]]
        )
        self.ranks[positions] = ranks
        self.queue.push(ranks, positions)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text, without special tokens.

    Null or empty text yields an empty list, and invalid UTF-8 is read as U+FFFD. Rows are encoded
    independently, regardless of id. An existing ``token_ids`` column is replaced and all other
    columns are preserved. Empty input returns no rows.
    """
    encode_udf = sliced_udf(vocabulary.encode, "array<int>", SLICE_BYTES)
    return docs.withColumn("token_ids", encode_udf(valid_utf8_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    Null lists and null ids decode to no bytes. An out-of-vocabulary id raises an error.
    """
    decode_udf = sliced_udf(vocabulary.decode, "binary", SLICE_BYTES // 4)
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` then ``decode`` in a single UDF, saving a JVM-to-Python round trip."""

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    codec_udf = sliced_udf(
        encode_and_decode_batch, "token_ids array<int>, decoded binary", SLICE_BYTES
    )
    return with_struct_fields(
        docs, codec_udf(valid_utf8_text()), "token_ids", "decoded"
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Split texts wherever a visible ASCII character is followed by a space.

    ``SPLIT_PATTERN`` always ends a pre-token there, so it only has to run once per distinct word.
    """
    words, counts = [], [np.zeros(0, np.int64)]
    for data, offsets in map(flat_bytes, slices(texts, MB)):
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == SPACE) & (data[:-1] > SPACE) & (data[:-1] < 0x80)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words.append(to_binary_column(data, boundaries).view(pa.string()))
        counts.append(np.diff(boundaries.searchsorted(offsets)))
    return pa.chunked_array(words, pa.string()), lengths_to_offsets(
        np.concatenate(counts)
    )


def _encode_deduplicated(
    encode_parts: Callable[[pa.Array], pa.Array],
    parts: pa.ChunkedArray,
    offsets: np.ndarray,
) -> pa.Array:
    """Encode each distinct value of ``parts`` once and regroup the ids into rows by ``offsets``."""
    dict_array = parts.dictionary_encode().combine_chunks()
    ids = encode_parts(dict_array.dictionary).take(dict_array.indices)
    return to_list_column(ids.values, ids.offsets.to_numpy()[offsets])
