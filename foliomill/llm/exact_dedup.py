"""Exact deduplication using Grace hash partitioning.

Records are partitioned by the leading bits of their text hash. A bucket that is too large for
memory is spilled again and repartitioned on more bits, until every bucket fits. Each bucket is then
deduplicated with an open-addressing hash table that compares full texts, so hash collisions cannot
cause false matches.

The same table first pre-aggregates duplicates within each input split to limit skew. Even a text
that makes up a third of the corpus reaches its bucket only once per split, and its ids are never
collected in a single task.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from foliomill.llm.arrays import MB, coalesce_batches, to_list_column, run_offsets
from foliomill.llm.columns import doc_id, pack_columns, sha256, text_or_empty
from foliomill.sources.scratch import broadcast_if_small, materialize

BUCKET_BYTES = 16 * MB
BYTES_PER_RECORD = 128
BUCKETS_PER_TASK = 4
MAX_BITS = 62


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared in full regardless of length, and null is treated as empty. Exactly one row
    per group is kept, even if that row is repeated: the one with the largest ``doc_id``, with nulls
    ranked lowest. Repeated rows each count towards ``group_size``. Other columns are ignored, and
    empty input returns no rows.
    """
    records = _spill_records(docs.select("doc_id", "text"), bucket_bytes)
    groups = _deduplicate_records(records, bucket_bytes).select(
        col("doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        sha256(text_or_empty()).alias("text_sha256"),
        "members",
    )
    by_record = groups.select("*", posexplode("members").alias("record_rank", "record"))
    rows = (
        records.select("record", "members")
        .join(by_record.drop("members"), "record")
        .select("*", posexplode("members").alias("row_rank", "doc_id"))
    )
    is_kept = (col("record_rank") == 0) & (col("row_rank") == 0)
    return rows.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged.

    Ties on both text and id are broken by a hash of the other columns, so the result is
    deterministic across reruns.
    """
    deduplicated = _deduplicate_records(
        _spill_records(docs, bucket_bytes), bucket_bytes
    )
    return deduplicated.select(
        *[
            "text" if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        ]
    )


def find_first_occurrences(
    hashes: Sequence[int], contents: Sequence[bytes]
) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (hash_code, content) in enumerate(zip(hashes, contents, strict=True)):
        slot = hash_code & mask
        while (entry := slots[slot]) >= 0 and (
            hashes[entry] != hash_code or contents[entry] != content
        ):
            slot = (slot + 1) & mask
        if entry < 0:
            slots[slot] = entry = index
        first_indices[index] = entry
    return first_indices


def assign_buckets(records: DataFrame, n_bits: int, bucket_bytes: int) -> DataFrame:
    """Assign each record to a ``bucket`` that fits in memory, using at least ``n_bits`` hash bits.

    A bucket with a single hash value cannot be split, and does not need to be: its records
    deduplicate to one.
    """
    # The leading 1 bit prevents bucket ids from colliding across recursion depths.
    bucket = shiftrightunsigned("hash", 64 - n_bits) + (1 << n_bits)
    bucketed = records.withColumn("bucket", bucket)
    sizes = bucketed.groupBy("bucket").agg(
        F.sum("n_bytes").alias("n_bytes"),
        (F.min("hash") < F.max("hash")).alias("divisible"),
    )
    oversized = materialize(
        sizes.filter(col("divisible") & (col("n_bytes") > bucket_bytes))
    )
    (largest_bytes,) = oversized.agg(F.max("n_bytes")).first()
    if largest_bytes is None or n_bits == MAX_BITS:
        return bucketed
    oversized = broadcast_if_small(oversized.select("bucket"))
    overflow = materialize(bucketed.join(oversized, "bucket", "left_semi"))
    next_bits = min(MAX_BITS, n_bits + (2 * largest_bytes // bucket_bytes).bit_length())
    within_limit = bucketed.join(oversized, "bucket", "left_anti")
    return within_limit.unionByName(assign_buckets(overflow, next_bits, bucket_bytes))


def _spill_records(docs: DataFrame, bucket_bytes: int) -> DataFrame:
    """Materialize one row per distinct text in each input chunk.

    Each row has a unique ``record`` id and lists its document ids in ``members``.
    """
    rows = docs.select(
        doc_id(),
        "text",
        pack_columns([name for name in docs.columns if name != "text"]),
    )
    serialized_row = col("row").cast("string")
    records = rows.withColumns(
        {
            "hash": xxhash64(text_or_empty()),
            "tie_break": xxhash64(serialized_row),
            "n_bytes": octet_length(text_or_empty())
            + octet_length(serialized_row)
            + BYTES_PER_RECORD,
            "copies": lit(1).cast("long"),
            "members": array("doc_id"),
        }
    )

    def deduplicate_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, bucket_bytes):
            yield from _fold(chunk).to_batches()

    pre_aggregated = records.mapInArrow(deduplicate_chunks, records.schema)
    return materialize(
        pre_aggregated.withColumn("record", monotonically_increasing_id())
    )


def _deduplicate_records(records: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return one record per distinct text, with the spilled ``record`` ids in ``members``."""
    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_record_ids = records.withColumn("members", array("record")).drop("record")
    buckets = assign_buckets(
        with_record_ids, (BUCKETS_PER_TASK * n_partitions).bit_length(), bucket_bytes
    )

    def deduplicate_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = []
        for chunk in coalesce_batches(batches, bucket_bytes):
            acc = [_fold(pa.concat_tables([*acc, chunk]))]
        yield from acc[0].to_batches()

    return buckets.groupBy("bucket").applyInArrow(deduplicate_bucket, buckets.schema)


def _fold(records: pa.Table) -> pa.Table:
    """Deduplicate records by text, keeping the one with the highest ``(doc_id, tie_break)``.

    ``copies`` are summed and ``members`` are concatenated, with the kept record's members first.
    """
    ranked = pc.sort_indices(
        records, [("doc_id", "descending"), ("tie_break", "descending")]
    )
    ranked = ranked.to_numpy()
    contents = records["text"].cast(pa.large_binary()).to_pylist()
    first_indices = find_first_occurrences(
        records["hash"].to_numpy()[ranked].tolist(),
        [contents[row] or b"" for row in ranked],
    )
    by_text = np.argsort(first_indices, kind="stable")
    order = ranked[by_text]
    group_offsets = run_offsets(first_indices[by_text])
    members = records["members"].take(order).combine_chunks()
    merged = {
        "copies": np.add.reduceat(
            records["copies"].to_numpy()[order], group_offsets[:-1]
        ),
        "members": to_list_column(
            members.values, members.offsets.to_numpy()[group_offsets]
        ),
    }
    top_records = records.take(order[group_offsets[:-1]])
    return pa.table(
        [merged.get(name, top_records[name]) for name in top_records.column_names],
        top_records.schema,
    )
