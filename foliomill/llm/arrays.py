"""NumPy views of Arrow columns, for vectorized processing of record batches on executors.

Variable-length rows are stored as one flat array plus ``offsets``: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

MB = 2**20
SPACE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ALL_BYTES = bytes(range(256))
LOWERCASE_TABLE = np.frombuffer(ALL_BYTES.lower(), np.uint8)
LETTER_OR_SPACE_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else SPACE for b in ALL_BYTES], "u1"
)

TextArray = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values. Runs never span rows."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each row in ascending order, and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def flat_bytes(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's elements into an Arrow binary column."""
    flat = np.ascontiguousarray(flat)
    item_bytes = flat.itemsize * int(np.prod(flat.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_bytes),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_column(column: TextArray, dtype: DTypeLike) -> np.ndarray:
    """Unpack a column built by ``to_binary_column`` into one flat array."""
    return np.frombuffer(flat_bytes(column)[0], dtype)


def to_list_column(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def slices(column: pa.Array, max_length: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_length`` bytes or elements. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(run_offsets(starts // max_length).tolist()):
        yield column[start:end]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Buffer consecutive batches until they reach ``min_bytes``. Never yields an empty table."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each position as a big-endian uint64, which sorts like the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer. Any subset of the output bits is a usable hash."""
    values = values ^ (values >> np.uint64(30))
    values *= HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lowercase_ascii(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the ASCII letters in the texts and return the bytes and offsets."""
    data, offsets = flat_bytes(texts)
    return LOWERCASE_TABLE[data], offsets


def normalize_letters(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, replace non-letters with spaces, and return the bytes and offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]", " "
    )
    data, offsets = flat_bytes(normalized)
    return LETTER_OR_SPACE_TABLE[data], offsets


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word, and the row offsets."""
    starts, ends = find_true_runs(
        (data != SPACE) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    n_chunks = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    chunks = sliding_uint64_windows(data)[chunk_starts] >> (
        64 - 8 * np.minimum(remaining, 8)
    )
    chunk_hashes = mix_hash64(mix_hash64(chunks) + remaining * GOLDEN_RATIO_64)
    return np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
    ), np.searchsorted(starts, offsets)
