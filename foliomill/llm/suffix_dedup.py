"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is the ``length``-byte substring at a given position. Its *anchor* (minimizer) is the
minimum hash of its shorter substrings, so equal windows have equal anchors, as do most adjacent
windows. A *segment* (``stretches`` in field names) is a run of windows with the same anchor.

1. Count anchors across the corpus. A window with a unique anchor cannot be a duplicate.
2. Deduplicate the remaining segments within each block and shuffle them to shards by anchor.
3. In each shard, sort the suffixes starting at each window with deep-shallow sorting. Equal windows
   become adjacent, and all except those with the lowest ``doc_id`` are reported to their blocks.

Hashes are used only for partitioning and pruning; window equality is always checked on the bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from foliomill.llm.arrays import (
    GOLDEN_RATIO_64,
    MB,
    to_binary_column,
    flat_bytes,
    to_list_column,
    sliding_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    find_true_runs,
)
from foliomill.llm.blocks import (
    NamedArrays,
    Blocks,
    ShardedLookup,
    MergedRequests,
    unpack_responses,
    checkpoint_and_release_shuffles,
    replicate_rows,
)
from foliomill.llm.columns import doc_id, text_or_empty
from foliomill.llm.suffix_sort import SHALLOW_DEPTH, build_suffix_array

BLOCK_BYTES = 2 * MB
BLOCKS_PER_SHARD = 4
SEGMENTS_PER_SHARD = 50_000
# Longer segments are split so that a bitmask with one bit per window fits in an integer.
MAX_WINDOWS = 32
# To limit skew, windows of anchors above this count are routed individually by their own hash.
HOT_ANCHOR_THRESHOLD = 20_000
CACHE_BYTES = 2**15


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a lower ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start`` and exclusive ``end`` as UTF-8 byte offsets) and the ``kept`` bytes. A span boundary
    may split a multi-byte character. Matches never cross document boundaries and are computed on
    the original input, not on the text remaining after removal.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, and duplicate input rows are preserved. Rows with a null id
    take no part in matching. Other columns are ignored, and empty input produces empty output.
    """
    if length < SHALLOW_DEPTH:
        raise ValueError(f"Repeats must be {SHALLOW_DEPTH} bytes long at least")

    def count_anchors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_TextBlock(rows, length).stretches()[2], return_counts=True)

    def build_requests(
        rows: pa.Table, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, NamedArrays]:
        requests = _TextBlock(rows, length).questions(anchor_counts, hot_anchor)
        return requests.routes, requests.fields()

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(rows, length)
        requests = block.questions(responses.filter(~pc.field("sorted")), hot_anchor)
        masks = unpack_responses(
            responses.filter(pc.field("sorted")), len(requests.routes)
        )
        return block.without(requests.repeated_windows(masks, len(block.data)))

    blocks = Blocks.of(docs.select(doc_id(), text_or_empty()), block_bytes)
    anchor_counts = checkpoint_and_release_shuffles(
        blocks.totals(count_anchors, BLOCKS_PER_SHARD, at_least=2, key_type=np.uint32)
    )
    (n_repeated,) = anchor_counts.agg(zeroifnull(F.sum(F.length("slots") / 4))).first()
    fields = {"stretches": (np.uint8, length + MAX_WINDOWS), "owners": np.int64}
    lookup = ShardedLookup(
        fields, partial(_flag_duplicate_windows, length=length), _merge_segments
    )
    duplicate_masks = blocks.ask(
        build_requests, lookup, int(n_repeated) // SEGMENTS_PER_SHARD + 1, anchor_counts
    )
    responses = anchor_counts.withColumn("sorted", lit(False))
    responses = responses.union(duplicate_masks.withColumn("sorted", lit(True)))
    spans_type = "array<struct<start: long, end: long>>"
    schema = (
        f"doc_id long, n_bytes long, removed {spans_type}, kept binary, copies long"
    )
    return replicate_rows(blocks.map(remove_duplicates, schema, responses))


@dataclass(frozen=True)
class _DeduplicatedSegments:
    """A block's segments, described by their ``starts``, window ``counts`` and document ``ids``.

    ``firsts`` indexes the first occurrence of each distinct segment, which has the lowest id among
    its duplicates. ``slots`` maps every segment to its entry in ``firsts``. Each row of
    ``distinct`` holds one distinct segment's zero-padded bytes, followed by its window count.
    """

    starts: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    firsts: np.ndarray
    slots: np.ndarray
    distinct: np.ndarray

    def spread(self, is_duplicate: np.ndarray) -> None:
        """Propagate duplicate window flags from first occurrences to all segments, in place."""
        first_indices = self.firsts[self.slots]
        has_higher_id = np.repeat(self.ids > self.ids[first_indices], self.counts)
        inherited_flags = is_duplicate[
            concat_ranges(self.starts[first_indices], self.counts)
        ]
        is_duplicate[concat_ranges(self.starts, self.counts)] = (
            has_higher_id | inherited_flags
        )


@dataclass(frozen=True)
class _SegmentRequests:
    """A block's segments, the ``pieces`` the distinct ones are split into, and the request order."""

    stretches: _DeduplicatedSegments
    pieces: _DeduplicatedSegments
    order: np.ndarray
    routes: np.ndarray

    def fields(self) -> NamedArrays:
        owners = self.pieces.ids[self.pieces.firsts]
        return {
            "stretches": self.pieces.distinct[self.order],
            "owners": owners[self.order],
        }

    def repeated_windows(self, masks: np.ndarray, n_bytes: int) -> np.ndarray:
        """Decode the shards' bitmasks into the positions of windows that occur under a lower id."""
        sent_indices = self.pieces.firsts[self.order]
        starts = self.pieces.starts[sent_indices]
        counts = self.pieces.counts[sent_indices]
        is_duplicate = np.zeros(n_bytes, bool)
        is_duplicate[concat_ranges(starts, counts)] = (
            np.repeat(masks, counts) >> concat_ranges(0, counts)
        ) & 1
        self.pieces.spread(is_duplicate)
        self.stretches.spread(is_duplicate)
        return np.flatnonzero(is_duplicate)


class _TextBlock:
    """A block's texts, concatenated in ``doc_id`` order."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = flat_bytes(self.rows["text"])
        self.length = length

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and anchor of each segment."""
        anchors = _compute_anchors(self.data, self.length)
        has_id = self.rows["doc_id"].is_valid().to_numpy()
        n_windows = (np.diff(self.offsets) - self.length + 1).clip(0) * has_id
        row_starts = self.offsets[:-1]
        row_ends = self.offsets[:-1] + n_windows
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[row_starts] = is_boundary[row_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        in_bounds = boundaries[:-1] < row_ends[self._row_at(boundaries[:-1])]
        starts, counts, _ = _split_runs(
            boundaries[:-1][in_bounds], np.diff(boundaries)[in_bounds], MAX_WINDOWS
        )
        return starts, counts, mix_hash64(anchors[starts])

    def questions(self, anchor_counts: pa.Table, hot_anchor: int) -> _SegmentRequests:
        starts, counts, anchors = self.stretches()
        unique_anchors, inverse = np.unique(anchors, return_inverse=True)
        frequencies = unpack_responses(anchor_counts, len(unique_anchors))[inverse]
        candidates = np.flatnonzero(frequencies)
        segments = self._fold(starts[candidates], counts[candidates])

        requested = candidates[segments.firsts]
        is_hot = frequencies[requested] > hot_anchor
        starts, counts, source_indices = _split_runs(
            starts[requested], counts[requested], np.where(is_hot, 1, MAX_WINDOWS)
        )
        pieces = self._fold(starts, counts)
        source_indices = source_indices[pieces.firsts]
        routes = anchors[requested][source_indices]
        is_hot_piece = is_hot[source_indices]
        keys = sliding_uint64_windows(self.data)
        hot_starts = starts[pieces.firsts][is_hot_piece]
        for offset in [*range(0, self.length - 8, 8), self.length - 8]:
            routes[is_hot_piece] = mix_hash64(
                routes[is_hot_piece] ^ keys[hot_starts + offset]
            )
        order = routes.argsort(kind="stable")
        return _SegmentRequests(segments, pieces, order, routes[order])

    def without(self, window_starts: np.ndarray) -> pa.Table:
        """Build the output rows, removing the windows at the given ascending positions."""
        gap_indices = np.flatnonzero(np.diff(window_starts) > self.length)
        starts = np.concatenate([window_starts[:1], window_starts[gap_indices + 1]])
        ends = (
            np.concatenate([window_starts[gap_indices], window_starts[-1:]])
            + self.length
        )
        is_removed = np.zeros(len(self.data), bool)
        is_removed[concat_ranges(starts, ends - starts)] = True
        starts, ends = find_true_runs(is_removed, self.offsets)
        span_offsets = starts.searchsorted(self.offsets)
        row_starts = self.offsets[self._row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - row_starts, ends - row_starts], ["start", "end"]
        )
        kept_offsets = self.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        result = {
            "doc_id": self.rows["doc_id"],
            "n_bytes": np.diff(self.offsets),
            "removed": to_list_column(spans, span_offsets),
            "kept": to_binary_column(self.data[~is_removed], kept_offsets),
            "copies": self.rows["copies"],
        }
        return pa.table(result)

    def _fold(self, starts: np.ndarray, counts: np.ndarray) -> _DeduplicatedSegments:
        width = self.length + MAX_WINDOWS
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        rows = sliding_window_view(padded, width)[starts]
        rows *= np.tri(MAX_WINDOWS, width, self.length - 1, np.uint8)[counts - 1]
        rows[:, -1] = counts
        ids = self.rows["doc_id"].fill_null(0).to_numpy()[self._row_at(starts)]
        first_indices, inverse = _find_distinct_rows(rows)
        return _DeduplicatedSegments(
            starts, counts, ids, first_indices, inverse, rows[first_indices]
        )

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    n_parts = length // 16
    n_substrings = length - 8 * n_parts + 1
    keys = sliding_uint64_windows(data)
    anchors = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for start in range(0, len(anchors), CACHE_BYTES):
        n = min(CACHE_BYTES, len(anchors) - start)
        key_hashes = mix_hash64(keys[start : start + n + length - 8].astype(np.uint64))
        hashes = key_hashes[: n + n_substrings - 1]
        for part in range(1, n_parts):
            hashes = (
                hashes * GOLDEN_RATIO_64 + key_hashes[8 * part : 8 * part + len(hashes)]
            )
        width = 1
        while width < n_substrings:
            step = min(width, n_substrings - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        anchors[start : start + n] = hashes
    return anchors


def _split_runs(
    starts: np.ndarray, counts: np.ndarray, limits: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs to fit their limits, returning each piece's start, length and source run index."""
    limits = np.broadcast_to(limits, counts.shape)
    n_pieces = -(-counts // limits)
    run_indices = np.repeat(np.arange(len(counts)), n_pieces)
    offsets = concat_ranges(0, n_pieces) * limits[run_indices]
    return (
        starts[run_indices] + offsets,
        np.minimum(counts[run_indices] - offsets, limits[run_indices]),
        run_indices,
    )


def _find_distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, and the inverse mapping from rows to them."""
    rows = to_binary_column(matrix, np.arange(len(matrix) + 1))
    inverse = rows.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1)), inverse


def _find_min_owners(
    stretches: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ``_find_distinct_rows`` result plus each distinct segment's minimum owner id."""
    first_indices, inverse = _find_distinct_rows(stretches)
    min_owners = owners[first_indices]
    np.minimum.at(min_owners, inverse, owners)
    return first_indices, inverse, min_owners


def _merge_segments(
    routes: np.ndarray, stretches: np.ndarray, owners: np.ndarray
) -> MergedRequests:
    """Forward each segment once, for its minimum owner; for others every window is a duplicate."""
    first_indices, inverse, min_owners = _find_min_owners(stretches, owners)
    order = routes[first_indices].argsort(kind="stable")

    def expand_responses(masks: np.ndarray) -> np.ndarray:
        full_masks = (1 << stretches[:, -1].astype(np.int64)) - 1
        return np.where(
            owners > min_owners[inverse], full_masks, masks[order.argsort()[inverse]]
        )

    arrays = {"stretches": stretches[first_indices[order]], "owners": min_owners[order]}
    return MergedRequests(routes[first_indices[order]], arrays, expand_responses)


def _flag_duplicate_windows(
    stretches: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask per segment in a shard, marking windows that also occur under a lower id."""
    first_indices, inverse, min_owners = _find_min_owners(stretches, owners)
    distinct = stretches[first_indices]
    n_windows = distinct[:, -1].astype(np.int64)
    suffix_starts = concat_ranges(
        np.arange(len(distinct)) * distinct.shape[1], n_windows
    )

    order, group_offsets = build_suffix_array(distinct.ravel(), suffix_starts, length)
    min_ids = np.repeat(min_owners, n_windows)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(min_ids[order], group_offsets[:-1]), np.diff(group_offsets)
    )

    counts = n_windows[inverse]
    is_duplicate = min_ids[
        concat_ranges(lengths_to_offsets(n_windows)[inverse], counts)
    ] < np.repeat(owners, counts)
    return np.add.reduceat(
        is_duplicate << concat_ranges(0, counts), lengths_to_offsets(counts)[:-1]
    )
