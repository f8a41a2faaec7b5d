"""Near-duplicate detection for embeddings using a pivot-permutation index (Chavez et al., 2008).

A vector's *signature* lists its nearest pivots in order, and the vector is added to the inverted
lists of the first few. Two vectors in a list are a candidate pair if their signatures share enough
pivots. Each pair is verified by exact cosine similarity, in the lowest-numbered list holding both.

Identical vectors are indexed once. Long lists are sub-partitioned by a secondary pivot without
losing any candidate pairs. Partitions that are still large are split into slices, and each pair of
slices is compared in a separate task, which returns link counts and a spanning forest rather than
all matching pairs.
"""

from dataclasses import dataclass
from math import acos, cos, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from foliomill.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from foliomill.llm.columns import sliced_udf
from foliomill.llm.components import (
    find_connected_components,
    find_local_components,
    with_component,
)
from foliomill.sources.scratch import broadcast_if_small, lookup_table, materialize

MIN_PIVOTS = 64
VECTORS_PER_PIVOT = 256
SAMPLE_PER_PIVOT = 2
# Maximum pivot dimension. Longer vectors are folded to fit; verification uses all dimensions.
MAX_PIVOT_WIDTH = 1024
INVERTED_LIST_KEY = ["label", "width", "pivot"]
UNPARTITIONED = -1


@dataclass(frozen=True)
class PivotIndexConfig:
    """Tuning parameters for the pivot index.

    The index targets one pivot per ``VECTORS_PER_PIVOT`` vectors, up to ``max_pivots``, chosen from
    a bounded sample of ``SAMPLE_PER_PIVOT`` vectors per pivot. Every vector is indexed. Raising
    ``lists`` or lowering ``min_shared`` increases both recall and cost.
    """

    max_pivots: int = 8192
    signature: int = 12
    lists: int = 4
    min_shared: int = 5
    slice_rows: int = 1024


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is >= ``threshold``.

    Returns, for every input row, ``vec_id``, ``n_links`` (the number of linked rows),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has
    that id). The search is approximate: it may miss a link, but never reports one below the
    threshold.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. A row with a null id is linked normally, but never supplies a
    component id and is never kept. Vectors of different dimensions are not linked. Duplicate rows
    link to each other and are all returned. Other columns are ignored, and empty input returns no
    rows.
    """
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    is_valid = coalesce(_is_valid_embedding(), lit(False))
    points = materialize(
        rows.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(
        _search_neighbors(
            points, _choose_pivots(points, threshold, index), threshold, index
        )
    )
    forest = matches.select(col("node").alias("a"), col("root").alias("b")).distinct()
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clustered = with_component(points, find_connected_components(forest)).join(
        degrees, "node", "left"
    )
    component_ids = materialize(
        clustered.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    linked = rows.filter(is_valid).join(
        clustered.join(component_ids, "component"), ["label", "embedding"]
    )
    return (
        linked.select("vec_id", n_links, "component_id")
        .union(rows.filter(~is_valid).select("vec_id", lit(0), "vec_id"))
        .withColumn("kept", coalesce(col("vec_id") == col("component_id"), lit(False)))
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _choose_pivots(
    points: DataFrame, threshold: float, index: PivotIndexConfig
) -> np.ndarray:
    """Greedily select well-separated pivots from a sample of the vectors.

    If several pivots came from one cluster of near-duplicates, its members would rank them in
    arbitrary order and could fail to match each other.
    """
    n_points, width = points.agg(F.count("*"), F.max(size("embedding"))).first()
    target_count = min(max(n_points // VECTORS_PER_PIVOT, MIN_PIVOTS), index.max_pivots)
    hash_ordered = points.select("embedding").orderBy(xxhash64("embedding"))
    sample = (
        hash_ordered.limit(SAMPLE_PER_PIVOT * target_count)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = _normalize_vectors(sample, min(width or 1, MAX_PIVOT_WIDTH)).astype(
        np.float32
    )
    max_similarity = cos(min(3 * acos(threshold), pi / 3))
    pivots = np.zeros((target_count, sample.shape[1]), np.float32)
    count = 0
    for vector in sample:
        if count < target_count and (pivots[:count] @ vector < max_similarity).all():
            pivots[count] = vector
            count += 1
    return pivots[:count]


def _search_neighbors(
    points: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return ``n_links`` and the local component ``root`` of each linked ``node``, per slice pair."""
    signature_len = min(index.signature, len(pivots))
    min_shared = min(index.min_shared, signature_len)
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        pivot_matrix = broadcast_pivots.value
        distances = (
            -_normalize_vectors(vectors, pivot_matrix.shape[1]).astype(np.float32)
            @ pivot_matrix.T
        )
        nearest = distances.argpartition(signature_len - 1, axis=1)[:, :signature_len]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        flat = np.take_along_axis(nearest, order, axis=1).ravel().astype(np.int32)
        return to_list_column(flat, signature_len * np.arange(len(vectors) + 1))

    def compare_slices(tile: pa.Table) -> pa.Table:
        pivot, secondary_pivot, low, high = (
            tile[c][0].as_py() for c in ("pivot", "second", "low", "high")
        )
        left, right = (
            np.flatnonzero(tile["slice"].to_numpy() == slice_id)
            for slice_id in (low, high)
        )
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, signature_len)
        )
        in_earlier_list = (signatures < pivot) & (
            np.arange(signature_len) < index.lists
        )
        in_earlier_list |= (signatures < secondary_pivot) & (signatures != pivot)
        candidates = _count_shared_pivots(signatures, True, left, right) >= min_shared
        candidates &= (
            _count_shared_pivots(signatures, in_earlier_list, left, right) == 0
        )
        if low == high:
            candidates = np.triu(candidates, 1)

        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        unit_vectors = _normalize_vectors(
            tile["embedding"].combine_chunks(), tile["width"][0].as_py()
        )
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        i, j = np.nonzero(is_similar & candidates[left_mask][:, right_mask])
        a = left[i]
        b = right[j]
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(a, copies[b], len(tile)) + np.bincount(
            b, copies[a], len(tile)
        )
        root = tile["node"].take(find_local_components(a, b, len(tile)))
        result = {
            "node": tile["node"],
            "n_links": n_links.astype(np.int64),
            "root": root,
        }
        return pa.table(result).filter(n_links > 0)

    signature = sliced_udf(compute_signatures, "array<int>", 2**16)("embedding")
    with_signatures = materialize(
        points.withColumns({"signature": signature, "width": size("embedding")})
    )
    postings = with_signatures.withColumn(
        "pivot", explode(F.slice("signature", 1, index.lists))
    )
    n_seconds = signature_len - min_shared + 1 if min_shared > 1 else 0
    tiles = (
        _divide_lists(postings, n_seconds, index.slice_rows)
        .withColumn("slice", pmod(xxhash64("embedding"), col("slices")))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
    )
    schema = "node long, n_links long, root long"
    return tiles.groupBy(*INVERTED_LIST_KEY, "second", "low", "high").applyInArrow(
        compare_slices, schema
    )


def _divide_lists(postings: DataFrame, n_seconds: int, slice_rows: int) -> DataFrame:
    """Sub-partition postings by secondary pivot (``second``) and add each partition's ``slices``.

    This is prefix filtering: a candidate pair shares enough other pivots that the smallest shared
    one is among the ``n_seconds`` smallest of both vectors. A list stays ``UNPARTITIONED`` if that
    shuffles fewer vectors, as it does for a short list or a single cluster of near-duplicates. The
    candidate pairs are the same either way.
    """
    n_slices = ceil(F.count("*") / slice_rows)
    size_aggs = n_slices.alias("slices"), (n_slices * F.count("*")).alias("shipped")
    secondary_pivots = F.slice(
        array_sort(array_remove("signature", col("pivot"))), 1, n_seconds
    )

    list_sizes = materialize(postings.groupBy(INVERTED_LIST_KEY).agg(*size_aggs))
    long_lists = broadcast_if_small(
        list_sizes.filter(col("slices") > n_seconds).select(INVERTED_LIST_KEY)
    )
    exploded = postings.join(long_lists, INVERTED_LIST_KEY).select(
        *INVERTED_LIST_KEY, explode(secondary_pivots).alias("second")
    )
    partition_sizes = materialize(
        exploded.groupBy(*INVERTED_LIST_KEY, "second").agg(*size_aggs)
    )
    partitioned_cost = partition_sizes.groupBy(INVERTED_LIST_KEY).agg(
        F.sum("shipped").alias("in_parts")
    )
    should_partition = (col("in_parts") < col("shipped")).alias("pays")
    decisions = lookup_table(
        list_sizes.join(partitioned_cost, INVERTED_LIST_KEY).select(
            *INVERTED_LIST_KEY, should_partition
        )
    )

    partition_keys = when(col("pays"), secondary_pivots).otherwise(lit([UNPARTITIONED]))
    all_sizes = partition_sizes.unionByName(
        list_sizes.withColumn("second", lit(UNPARTITIONED))
    ).drop("shipped")
    return (
        postings.join(decisions, INVERTED_LIST_KEY, "left")
        .select(*postings.columns, explode(partition_keys).alias("second"))
        .join(broadcast_if_small(all_sizes), [*INVERTED_LIST_KEY, "second"])
    )


def _count_shared_pivots(
    signatures: np.ndarray, mask: np.ndarray | bool, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the pivots selected by ``mask`` that each left row shares with each right row."""
    pivots, columns = np.unique(signatures, return_inverse=True)
    membership = np.zeros((len(signatures), len(pivots)), np.float32)
    np.put_along_axis(membership, columns.reshape(signatures.shape), mask, axis=1)
    return membership[left] @ membership[right].T


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Return L2-normalized float64 vectors, zero-padded or folded to ``width`` dimensions."""
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    values = vectors.flatten().to_numpy().astype(np.float64)
    rows = offsets_to_row_indices(offsets)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])
    values = np.ldexp(values, -np.frexp(max_abs)[1][rows])
    flat_indices = rows * width + concat_ranges(0, lengths) % width
    matrix = np.bincount(flat_indices, values, len(lengths) * width).reshape(-1, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
