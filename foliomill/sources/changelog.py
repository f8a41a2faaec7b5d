"""Merge-on-read keyed tables, where the cost of an upsert scales with the rows it changes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foliomill.operators.versions import get_precedence_columns, deduplicate_by_key
from foliomill.session import run_concurrently
from foliomill.sources import files
from foliomill.sources.scratch import broadcast_if_small
from foliomill.sources.stored import MONTH_PARTITIONING, PartitionSpec, StoredTable
from foliomill.sources.tables import PanelSpec

UPDATES_PER_COMPACTION = 50


class ChangeLog:
    """A Parquet table where each upsert appends its rows under a new ``version``.

    Reads deduplicate by key, keeping the row with the highest ``precedence`` values and breaking
    ties by version. Upserts are therefore idempotent and safe to retry after a partial failure.
    Every ``compact_every`` updates, the changed partitions are rewritten to drop superseded rows
    and merge small files. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partitioning: PartitionSpec | None = MONTH_PARTITIONING,
        precedence: Sequence[str] = (),
        compact_every: int = UPDATES_PER_COMPACTION,
    ):
        self.stored = StoredTable(
            spark, path, f"{schema}, version bigint", key, partitioning
        )
        self.columns = self.stored.columns[:-1]
        self.partitioning = partitioning
        self.precedence = [*precedence, "version"]
        self.compact_every = compact_every
        # Alternate between two marker files so one stays intact if the writer crashes mid-write.
        self._markers = [
            files.join(f"{path}.updates", f"version-{n}.json") for n in range(2)
        ]

    @classmethod
    def of_feed(
        cls,
        spark: SparkSession,
        path: str,
        spec: PanelSpec,
        columns: Sequence[str],
        **options,
    ) -> "ChangeLog":
        """Create a month-partitioned log of a feed's key and the precedence columns for ``columns``."""
        precedence = get_precedence_columns(spec, columns)
        schema = spec.schema(
            [name for name in spec.columns if name in (*spec.key, *precedence)]
        )
        return cls(
            spark, path, schema, spec.key, MONTH_PARTITIONING, precedence, **options
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.stored.read()).select(*self.columns)

    def lookup(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the ``on`` columns. For writer use only.

        The join columns must be part of the key or functionally dependent on it. If they also
        determine the partition, other partitions are pruned. ``keys_df`` is read several times, so
        it should be materialized.
        """
        keys_df = keys_df.select(*on)
        partitioning = self.partitioning
        if partitioning and partitioning.follows_from(on):
            actions = [
                partial(partitioning.values_in, keys_df),
                partial(broadcast_if_small, keys_df),
            ]
            partitions, join_keys_df = run_concurrently(keys_df.sparkSession, actions)
            stored_df = partitioning.add_to(self.stored.read_for_update(partitions))
        else:
            stored_df = self.stored.read_for_update()
            join_keys_df = broadcast_if_small(keys_df)
        matched_df = stored_df.join(join_keys_df, list(on), "left_semi")
        return self._current(matched_df).select(*self.columns)

    def upsert(self, df: DataFrame) -> None:
        """Append ``df`` as a new version, and compact if due.

        ``df`` must have at most one row per key. The append does not read or rewrite stored rows.
        """
        marker = self._next_marker()
        self.stored.append(
            df.withColumn("version", lit(marker["version"]).cast("bigint"))
        )
        if marker["version"] - marker["compacted"] >= self.compact_every:
            self.compact()

    def upsert_and_read(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and read the appended rows back from the new files to avoid recomputing them.

        If the upsert triggers a compaction, rows outranked by an existing row are not returned.
        """
        existing_files = set(self.stored.read_for_update().inputFiles())
        version = self._marker()["version"] + 1
        self.upsert(df)
        stored_df = self.stored.read_for_update()
        new_file_names = [
            path.rpartition("/")[2]
            for path in stored_df.inputFiles()
            if path not in existing_files
        ]
        is_new_row = col("_metadata.file_name").isin(new_file_names) & (
            col("version") == version
        )
        return stored_df.filter(is_new_row).select(*self.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        version = lit(self._next_marker()["version"]).cast("bigint")
        self.stored.overwrite(df.withColumn("version", version))

    def compact(self) -> None:
        """Rewrite the table to one row per key, so a plain Parquet reader sees its current state."""
        stored_df = self.stored.read_for_update()
        marker = self._marker()
        if self.partitioning:
            changed_partitions = self.partitioning.values_in(
                stored_df.filter(col("version") > marker["compacted"])
            )
            self.stored.overwrite_partitions(
                self._current(self.stored.read(changed_partitions)), changed_partitions
            )
        else:
            self.stored.rewrite_in_order(self._current(stored_df))
        self._next_marker(compacted=marker["version"] + 1)

    def _current(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, repartitioning by user so downstream windows can reuse the shuffle.

        Skew is limited: the calendar and ``compact_every`` bound the rows per user, regardless of
        account activity.
        """
        if "user_id" in self.stored.key:
            df = df.repartition("user_id")
        return deduplicate_by_key(df, self.stored.key, self.precedence)

    def _marker(self) -> dict:
        partition_sql = self.partitioning and self.partitioning.sql
        valid_markers = filter(
            None, [files.read_json(self.stored.spark, path) for path in self._markers]
        )
        initial_marker = {"version": 0, "compacted": 0, "layout": partition_sql}
        marker = max(
            valid_markers, key=lambda marker: marker["version"], default=initial_marker
        )
        if marker["layout"] != partition_sql:
            raise ValueError(
                f"{self.stored.path} is partitioned by {marker['layout']} already"
            )
        return marker

    def _next_marker(self, **overrides: int) -> dict:
        marker = self._marker() | overrides
        marker["version"] += 1
        files.write_json(
            self.stored.spark, self._markers[marker["version"] % 2], marker
        )
        return marker
