"""Exact Jaccard similarity join on word shingles with prefix filtering (PPJoin+, Xiao et al., 2008).

1. Deduplicate identical texts and compute each shingle's document frequency over the distinct texts.
2. Sort each set by ascending frequency. Shingles unique to one text sort first and can't overlap, so
   only their count is stored; a text whose prefix has only unique shingles can't match any other.
3. Join the sets on their prefix shingles, applying the length, positional and bitmap filters. The
   bitmap filter (Sandes et al., 2020) prunes clusters that are similar but below the threshold.
4. Apply the suffix filter to each distinct candidate pair and verify it once.

Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the
shingle size yields a single shingle of all its words. Shingles are compared by a 56-bit hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256 as sha256_of
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    floor,
    greatest,
    least,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from foliomill.llm.arrays import (
    GOLDEN_RATIO_64,
    MB,
    TextArray,
    to_list_column,
    lowercase_ascii,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mix_hash64,
    sorted_unique_per_row,
    hash_words,
)
from foliomill.llm.blocks import (
    Blocks,
    unpack_responses,
    checkpoint_and_release_shuffles,
)
from foliomill.llm.columns import doc_id, pack_columns, sha256, text_or_empty
from foliomill.llm.components import find_connected_components, with_component
from foliomill.operators.versions import deduplicate_by_key
from foliomill.sources.scratch import materialize

BLOCK_BYTES = 2 * MB
BLOCKS_PER_SHARD = 3
HASH_BITS = 56
BITMAP_WORDS = 4
SIZE_CLASS_RATIO = 1.1
# Comparison budget per posting for the first pass over unconnected sets, and its growth per pass.
FIRST_EFFORT, EFFORT_GROWTH = 256, 16
SUFFIX_FILTER_DEPTH = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words`` and the minimum Jaccard similarity for a match, in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and a threshold from 1 to 100 percent"
            )

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // 100 + 1

    def enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets of combined size ``total_size``."""
        return overlap * (100 + self.percent) >= total_size * self.percent

    def least_overlap(self, total_size: int) -> int:
        return -(-total_size * self.percent // (100 + self.percent))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and that document is kept.
    Pairs already known to be connected are not verified again, so the cost of a large cluster of
    near-duplicates is linear in its size. No match between two groups is missed.

    Texts are never truncated. Null texts and texts without words match nothing. Each row is
    compared by its own text, regardless of its id. Null ids sort last, so ``component_id`` is null
    only if all ids in the group are null. Duplicate rows are each returned, with identical values.
    Other columns are ignored, and empty input returns no rows.
    """
    groups = _find_duplicate_groups(docs, similarity, block_bytes)
    return groups.select("doc_id", "n_shingles", "component_id", "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns and no duplicate rows."""
    kept_keys = (
        _find_duplicate_groups(docs, similarity, block_bytes)
        .filter("kept")
        .select("identity")
        .distinct()
    )
    rows = docs.select(_document_key().alias("identity"), pack_columns(docs.columns))
    rows = rows.withColumn("tie_break", xxhash64(col("row").cast("string")))
    deduplicated = deduplicate_by_key(rows, ["identity"], ["tie_break"])
    return deduplicated.join(kept_keys, "identity").select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each matching pair of distinct texts once, with its ``jaccard`` similarity.

    Texts are identified by ``a_sha256`` < ``b_sha256``, the same digests that
    ``find_exact_duplicates`` returns. The output is quadratic in the size of a near-duplicate
    cluster, so prefer ``find_near_duplicates`` if only the groups are needed. See that function for
    how edge cases are handled.
    """
    sets = _build_ordered_sets(docs, similarity, block_bytes)
    postings = _build_prefix_postings(sets)
    matches = _verified(
        _generate_candidate_pairs(postings, postings, similarity, "node"),
        sets,
        similarity,
    )
    for side in ("a", "b"):
        hex_digest = lower(F.hex("digest")).alias(f"of_{side}")
        matches = matches.join(sets.select(col("node").alias(side), hex_digest), side)
    digest_cols = least("of_a", "of_b").alias("a_sha256"), greatest(
        "of_a", "of_b"
    ).alias("b_sha256")
    return matches.select(*digest_cols, "jaccard")


def compute_shingle_sets(texts: TextArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and their row offsets."""
    hashes, offsets = hash_words(*lowercase_ascii(texts))
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short text still yields one full shingle.
    starts = offsets[:-1] + (words - 1) * np.arange(len(n_words))
    padded = np.zeros(len(hashes) + (words - 1) * (len(n_words) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = hashes
    combined = np.zeros(len(padded) - words + 1, np.uint64)
    for position in range(words):
        combined *= GOLDEN_RATIO_64
        combined += padded[position : position + len(combined)]
    n_shingles = np.maximum(n_words - words + 1, n_words > 0)
    return sorted_unique_per_row(
        mix_hash64(combined[concat_ranges(starts, n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def difference_lower_bound(
    x: np.ndarray, y: np.ndarray, depth: int = SUFFIX_FILTER_DEPTH
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted sets (the suffix filter).

    Both sets are split recursively at the median of ``y``. On each side, they differ by at least
    the difference in their lengths.
    """
    if depth == 0 or len(x) == 0 or len(y) == 0:
        return abs(len(x) - len(y))
    middle = len(y) // 2
    split = int(x.searchsorted(y[middle]))
    pivot_found = int(split < len(x) and x[split] == y[middle])
    left_bound = difference_lower_bound(x[:split], y[:middle], depth - 1)
    return (
        left_bound
        + 1
        - pivot_found
        + difference_lower_bound(x[split + pivot_found :], y[middle + 1 :], depth - 1)
    )


def _document_key() -> Column:
    """Build a document key whose minimum within a group identifies the document to keep."""
    digest = unhex(sha256(text_or_empty())).alias("digest")
    return struct(col("doc_id").isNull().alias("nameless"), doc_id(), digest)


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    sets = _build_ordered_sets(docs, similarity, block_bytes)
    texts = with_component(
        sets.select("node", "digest", "size"), _find_components(sets, similarity)
    )
    rows = docs.select(_document_key().alias("identity")).select("*", "identity.digest")
    empty_text_key = when(col("size") == 0, col("identity")).alias("alone")
    members = materialize(
        rows.join(texts, "digest").select(
            "identity", "size", struct("component", empty_text_key).alias("group")
        )
    )
    groups = members.groupBy("group").agg(
        F.min("identity").alias("least"), count("*").alias("n")
    )
    return members.join(materialize(groups), "group").select(
        "identity",
        "identity.doc_id",
        col("size").alias("n_shingles"),
        col("least.doc_id").alias("component_id"),
        col("n").alias("group_size"),
        (col("identity") == col("least")).alias("kept"),
    )


def _build_ordered_sets(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``digest`` and shingle set ``size``.

    For texts that could have a match, ``shared`` holds the shingles that also occur in other texts,
    encoded as integers that sort from rare to common. The first ``in_prefix`` of them are in the
    prefix. Each shared shingle toggles one bit of ``bitmap``.
    """

    def count_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            compute_shingle_sets(rows["text"], similarity.words)[0], return_counts=True
        )

    def sort_by_frequency(rows: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = compute_shingle_sets(rows["text"], similarity.words)
        distinct, inverse = np.unique(hashes, return_inverse=True)
        frequency = unpack_responses(responses, len(distinct))[inverse]
        row_indices = offsets_to_row_indices(offsets)
        sizes = np.diff(offsets)
        n_unshared = np.bincount(row_indices[frequency == 0], minlength=len(sizes))
        in_prefix = np.where(
            sizes > 0, similarity.prefix_length(sizes) - n_unshared, 0
        ).clip(0)
        shared_indices = np.flatnonzero((frequency > 0) & (in_prefix > 0)[row_indices])
        frequency_bucket = np.minimum(
            4 * np.log2(frequency[shared_indices]), 127
        ).astype(np.int64)
        shingles = frequency_bucket << HASH_BITS | (
            hashes[shared_indices] >> (64 - HASH_BITS)
        ).astype(np.int64)
        digests = [sha256_of(text.as_buffer()).digest() for text in rows["text"]]
        shared = to_list_column(
            *sorted_unique_per_row(shingles, shared_indices.searchsorted(offsets))
        )
        bitmaps = np.zeros((len(sizes), BITMAP_WORDS), np.int64)
        np.bitwise_xor.at(
            bitmaps,
            (row_indices[shared_indices], shingles // 64 % BITMAP_WORDS),
            1 << shingles % 64,
        )
        bitmap = to_list_column(bitmaps.ravel(), BITMAP_WORDS * np.arange(len(offsets)))
        columns = [digests, sizes, in_prefix, shared, bitmap]
        return pa.table(columns, ["digest", "size", "in_prefix", "shared", "bitmap"])

    blocks = Blocks.of(docs.select(text_or_empty()), block_bytes)
    frequencies = blocks.totals(
        count_shingles, BLOCKS_PER_SHARD, at_least=2, key_type=np.uint32
    )
    schema = "digest binary, size long, in_prefix long, shared array<long>, bitmap array<long>"
    sets = blocks.map(sort_by_frequency, schema, frequencies)
    return checkpoint_and_release_shuffles(
        sets.withColumn("node", monotonically_increasing_id())
    )


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``. ``rest`` is the suffix length, including that shingle."""
    prefix = posexplode(F.slice("shared", 1, col("in_prefix").cast("int")))
    n_shared = size("shared").cast("long").alias("n_shared")
    exploded = sets.select(
        "node", "size", n_shared, "bitmap", prefix.alias("at", "shingle")
    )
    return exploded.withColumn("rest", col("n_shared") - col("at")).drop("at")


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find connected components in multiple passes to avoid an all-pairs join within a cluster.

    Each set is first compared only with the leader postings of its shingles, which finds nearly all
    connections. If two sets share a shingle but are still in different components, at least one is
    outside that shingle's main component, so later passes only probe with those outside postings.
    If a shingle has many of them, they are compared with a growing sample of its postings, until
    the final pass compares the remaining ones with all of them.
    """
    postings = _build_prefix_postings(sets)
    checked_pairs = checkpoint_and_release_shuffles(
        _generate_candidate_pairs(
            postings, materialize(_select_leader_postings(postings)), similarity, "node"
        )
    )
    components = find_connected_components(
        checkpoint_and_release_shuffles(_verified(checked_pairs, sets, similarity))
    )
    budget = FIRST_EFFORT
    sample_value = xxhash64("node") / 2.0**64 + 0.5
    while True:
        cross_component = _find_cross_component_postings(postings, components)
        (max_outside,) = cross_component.agg(zeroifnull(F.max("n_outside"))).first()
        outside_postings = cross_component.filter(col("component") != col("main"))
        sampled_postings = cross_component.filter(
            sample_value * col("n_outside") <= budget
        )
        candidates = _generate_candidate_pairs(
            outside_postings, sampled_postings, similarity, "component"
        )
        pairs = checkpoint_and_release_shuffles(
            candidates.join(checked_pairs, ["a", "b"], "left_anti")
        )
        if not (
            matches := checkpoint_and_release_shuffles(
                _verified(pairs, sets, similarity)
            )
        ).isEmpty():
            components = find_connected_components(
                matches.select("a", "b").union(components).distinct()
            )
        if max_outside <= budget:
            return components
        postings = cross_component.filter(col("n_outside") > budget).select(
            postings.columns
        )
        checked_pairs = checked_pairs.union(pairs)
        budget = budget * EFFORT_GROWTH


def _select_leader_postings(postings: DataFrame) -> DataFrame:
    """For each shingle and size class, select the posting with the earliest relative position.

    Without size classes, an excerpt too short to match a cluster could become the leader for all of
    its members.
    """
    size_class = floor(log(SIZE_CLASS_RATIO, "size"))
    posting = struct(col("rest") / col("size"), *postings.drop("shingle").columns)
    leaders = postings.groupBy("shingle", size_class).agg(F.max(posting).alias("best"))
    return leaders.select("shingle", "best.*")


def _find_cross_component_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings of shingles that span multiple components.

    ``main`` is the component with the most postings for the shingle, and ``n_outside`` counts the
    postings in all other components.
    """
    labelled_postings = with_component(postings, components)
    largest = F.max(struct("count", "component"))
    n_outside = (F.sum("count") - largest["count"]).alias("n_outside")
    counts = (
        labelled_postings.groupBy("shingle", "component").count().groupBy("shingle")
    )
    shingles = counts.agg(largest["component"].alias("main"), n_outside).filter(
        "n_outside > 0"
    )
    return checkpoint_and_release_shuffles(
        labelled_postings.join(materialize(shingles), "shingle")
    )


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, similarity: SimilarityConfig, group_col: str
) -> DataFrame:
    """Return pairs ``a`` < ``b`` that share a shingle, differ in ``group_col`` and pass the filters."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"x.{name}"), col(f"y.{name}")

    sizes, nodes, (x_bits, y_bits) = (
        column_pair("size"),
        column_pair("node"),
        column_pair("bitmap"),
    )
    length_filter = 100 * least(*sizes) >= similarity.percent * greatest(*sizes)
    # At a pair's first common shingle, the shorter suffix is an upper bound on the overlap.
    positional_filter = similarity.enough(least(*column_pair("rest")), sum(sizes))
    # Each differing bit implies a shingle that is in only one of the two sets.
    hamming_distance = sum(
        bit_count(x_bits[word].bitwiseXOR(y_bits[word])) for word in range(BITMAP_WORDS)
    )
    bitmap_filter = similarity.enough(
        sum(column_pair("n_shared")) - hamming_distance, 2 * sum(sizes)
    )
    return (
        left.alias("x")
        .join(right.alias("y"), "shingle")
        .filter(
            ne(*column_pair(group_col))
            & length_filter
            & positional_filter
            & bitmap_filter
        )
        .select(least(*nodes).alias("a"), greatest(*nodes).alias("b"))
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their ``jaccard`` similarity."""

    def jaccard(x: np.ndarray, y: np.ndarray, total_size: int) -> float:
        min_overlap = similarity.least_overlap(total_size)
        if difference_lower_bound(x, y) > len(x) + len(y) - 2 * min_overlap:
            return 0.0
        overlap = np.count_nonzero(x.take(x.searchsorted(y), mode="clip") == y)
        return overlap / (total_size - overlap) if overlap >= min_overlap else 0.0

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, ys = (
                (row.values.to_numpy() for row in batch[f"{side}_shared"])
                for side in "ab"
            )
            total_sizes = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
            scores = np.fromiter(
                map(jaccard, xs, ys, total_sizes.tolist()), float, len(batch)
            )
            yield batch.select(["a", "b"]).append_column("jaccard", scores).filter(
                scores > 0
            )

    candidate_sets = sets.filter(col("in_prefix") > 0).select("node", "size", "shared")
    for side in "ab":
        pairs = pairs.join(
            candidate_sets.toDF(side, f"{side}_size", f"{side}_shared"), side
        )
    return pairs.mapInArrow(verify_batches, "a long, b long, jaccard double")
