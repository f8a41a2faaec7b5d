"""Sharded, corpus-wide lookups of words, shingles or passages from blocks of documents.

Exploding to one row per word or shingle would multiply the row count by a hundred, and frequent
keys would cause skew. Instead, documents are hash-partitioned into blocks, and each block sends one
request per distinct key. Requests are routed to shards by hash as packed arrays, one row per block
and shard, and responses are returned the same way.

No task receives more than ``FAN_IN`` requests for the same key. If there are more blocks than that,
they are split into *block groups*, each with its own shards. These shards merge duplicate requests
and forward them as if they were blocks themselves, as in a tree aggregation, so rows stay densely
packed and task sizes stay bounded at any scale.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from foliomill.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from foliomill.sources.scratch import materialize

BYTES_PER_ROW = 64
# With 2 MB blocks, requests go directly to their shard up to 32 GB, and via one relay up to 512 TB.
FAN_IN = 2**14
RESPONSE_SCHEMA = "block int, slots binary, values binary"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

NamedArrays = Mapping[str, np.ndarray]


class MergedRequests(NamedTuple):
    """Distinct requests sorted by routing hash. ``spread`` maps responses back to the originals."""

    routes: np.ndarray
    arrays: NamedArrays
    spread: Callable[[np.ndarray], np.ndarray]


class ShardedLookup(NamedTuple):
    """Request schema and handlers for a lookup. A request has one value for each of ``fields``.

    ``answer`` takes one array per field for a whole shard and returns an integer per request.
    ``merge`` takes the same arrays, plus their ``routes``, for a shard of one block group.
    """

    fields: Mapping[str, DTypeLike]
    answer: Callable[..., np.ndarray]
    merge: Callable[..., MergedRequests]


@dataclass(frozen=True)
class Blocks:
    """Deduplicated rows with a ``copies`` count, hash-partitioned into ``count`` blocks.

    Block assignment depends only on row content, so it is deterministic across task retries. For
    relay blocks, each run of ``width`` consecutive blocks partitions the keys of one block group.
    """

    rows: DataFrame
    count: int
    width: int = 1

    @classmethod
    def of(cls, rows: DataFrame, block_bytes: int) -> "Blocks":
        """Partition rows with non-null ``text``, pre-aggregating duplicates before the shuffle."""
        columns = rows.columns
        (total_bytes,) = rows.agg(
            zeroifnull(F.sum(octet_length("text") + BYTES_PER_ROW))
        ).first()
        n_blocks = total_bytes // block_bytes + 1

        def combine_duplicates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grouped = pa.table(batch).group_by(columns, use_threads=False)
                counts = grouped.aggregate([([], "count_all")]).select(
                    [*columns, "count_all"]
                )
                yield from counts.rename_columns([*columns, "copies"]).to_batches()

        combined_df = rows.mapInArrow(
            combine_duplicates, f"{rows.schema.toDDL()}, copies long"
        )
        bucketed_df = combined_df.withColumn(
            "block", pmod(xxhash64(*columns), n_blocks).cast("int")
        )
        grouped_rows = bucketed_df.repartition("block").groupBy("block", *columns)
        return cls(grouped_rows.agg(F.sum("copies").alias("copies")), n_blocks)

    def map(
        self, func: Callable, schema: str, responses: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``func`` to each block's rows, cogrouped with its ``responses`` if given."""
        grouped = self.rows.groupBy("block")
        if responses is None:
            return grouped.applyInArrow(lambda rows: func(rows), schema)
        # The responses derive from these rows, so re-alias them to avoid self-join ambiguity.
        responses = responses.select(
            [col(name).alias(name) for name in responses.columns]
        )
        cogrouped = grouped.cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, block_responses: func(rows, block_responses), schema
        )

    def ask(
        self,
        build_requests: Callable[..., tuple[np.ndarray, NamedArrays]],
        lookup: ShardedLookup,
        n_shards: int,
        previous_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Run a sharded lookup and return responses that a block reads with ``unpack_responses``.

        ``build_requests`` takes the arguments that ``map`` passes. It returns the 64-bit routing
        hashes of a block's requests in ascending order, and one array per request field.
        """
        n_groups = ceil(self.count / self.width / FAN_IN)
        blocks_per_group = self.width * ceil(self.count / self.width / n_groups)
        shards_per_group = ceil(n_shards / n_groups)
        fields = (
            lookup.fields if n_groups == 1 else {"routes": np.uint64, **lookup.fields}
        )

        def pack_requests(rows: pa.Table, *extra_tables: pa.Table) -> pa.Table:
            routes, arrays = build_requests(rows, *extra_tables)
            sender, arrays = rows["block"][0], {"routes": routes, **arrays}
            shard_ids = (
                (routes >> np.uint64(32)) * np.uint64(shards_per_group)
            ) >> np.uint64(32)
            offsets = run_offsets(shard_ids)
            first_shard = sender.as_py() // blocks_per_group * shards_per_group
            return pa.table(
                {
                    "block": shard_ids[offsets[:-1]].astype(np.int32)
                    + np.int32(first_shard),
                    "sender": pa.repeat(sender, len(offsets) - 1),
                    "first": offsets[:-1].astype(np.int32),
                    "count": np.diff(offsets).astype(np.int32),
                    **{
                        name: to_binary_column(arrays[name], offsets) for name in fields
                    },
                }
            )

        def unpack_requests(requests: pa.Table) -> NamedArrays:
            return {
                name: flatten_binary_column(requests[name], dtype)
                for name, dtype in fields.items()
            }

        def handle_requests(requests: pa.Table) -> pa.Table:
            return _pack_responses(requests, lookup.answer(**unpack_requests(requests)))

        def relay_requests(requests: pa.Table) -> tuple[np.ndarray, NamedArrays]:
            merged = lookup.merge(**unpack_requests(requests.sort_by("sender")))
            return merged.routes, merged.arrays

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            requests = requests.sort_by("sender")
            merged = lookup.merge(**unpack_requests(requests))
            return _pack_responses(
                requests, merged.spread(unpack_responses(responses, len(merged.routes)))
            )

        fields_ddl = ", ".join(f"{name} binary" for name in fields)
        schema = f"block int, sender int, first int, count int, {fields_ddl}"
        shards = Blocks(
            self.map(pack_requests, schema, previous_responses),
            n_groups * shards_per_group,
            shards_per_group,
        )
        if n_groups == 1:
            return shards.map(handle_requests, RESPONSE_SCHEMA)
        return shards.map(
            relay_responses,
            RESPONSE_SCHEMA,
            shards.ask(relay_requests, lookup, n_shards),
        )

    def totals(
        self,
        count_hashes: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        blocks_per_shard: int,
        at_least: int = 1,
        key_type: type = np.uint64,
    ) -> DataFrame:
        """Sum counts by hash across the corpus, given each block's sorted hashes and their counts.

        Totals below ``at_least`` are returned as 0. Using ``np.uint32`` for ``key_type`` halves the
        shuffle size, but about one hash in three thousand collides and is counted with another.
        """

        def build_requests(rows: pa.Table) -> tuple[np.ndarray, NamedArrays]:
            hashes, counts = count_hashes(rows)
            return hashes, {
                "keys": hashes.astype(key_type),
                "counts": counts.astype(np.int64),
            }

        def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
            _, inverse = np.unique(keys, return_inverse=True)
            sums = np.bincount(inverse, counts)
            return np.where(sums >= at_least, sums, 0)[inverse]

        def merge_requests(
            routes: np.ndarray, keys: np.ndarray, counts: np.ndarray
        ) -> MergedRequests:
            hashes, first_indices, inverse = np.unique(
                routes, return_index=True, return_inverse=True
            )
            arrays = {
                "keys": keys[first_indices],
                "counts": np.bincount(inverse, counts).astype(np.int64),
            }
            return MergedRequests(hashes, arrays, lambda sums: sums[inverse])

        lookup = ShardedLookup(
            {"keys": key_type, "counts": np.int64}, sum_by_key, merge_requests
        )
        return self.ask(build_requests, lookup, self.count // blocks_per_shard + 1)


def unpack_responses(responses: pa.Table, n_requests: int) -> np.ndarray:
    """Return a block's response values in request order."""
    values = np.zeros(n_requests, np.int64)
    values[flatten_binary_column(responses["slots"], np.uint32)] = (
        flatten_binary_column(responses["values"], np.int64)
    )
    return values


def replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to keep the arrays small."""
    copies, chunk_size = col("copies"), 2**16
    chunks_df = rows.withColumn(
        "done", explode(sequence(lit(0), copies - 1, lit(chunk_size)))
    )
    copy_index = explode(sequence(lit(1), least(copies - col("done"), lit(chunk_size))))
    return chunks_df.withColumn("done", copy_index).drop("copies", "done")


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _pack_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Pack a shard's response values by sender. Zero values are omitted."""
    counts = requests["count"].to_numpy()
    nonzero_indices = np.flatnonzero(values)
    offsets = nonzero_indices.searchsorted(lengths_to_offsets(counts))
    slots = concat_ranges(requests["first"].to_numpy(), counts)[nonzero_indices].astype(
        np.uint32
    )
    columns = {
        "block": requests["sender"],
        "slots": to_binary_column(slots, offsets),
        "values": to_binary_column(values[nonzero_indices].astype(np.int64), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
