"""Plain Parquet tables that support replacing partitions with a single write."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, when
from pyspark.sql.types import StructType

from foliomill.sources import files
from foliomill.sources.scratch import broadcast_if_small, create_small_df


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column and the SQL expression that derives it from ``source``."""

    column: str
    sql_type: str
    sql: str
    source: str

    def follows_from(self, columns: Sequence[str]) -> bool:
        return self.column in columns or self.source in columns

    def add_to(self, rows: DataFrame) -> DataFrame:
        if self.column in rows.columns:
            return rows
        return rows.withColumn(self.column, expr(self.sql))

    def values_in(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``rows``: at most one per month or bucket."""
        distinct_values = collect_set(col(self.column).cast("string"))
        return sorted(self.add_to(rows).agg(distinct_values).first()[0])

    def among(self, values: Sequence[str]) -> Column:
        return col(self.column).cast("string").isin(list(values))


MONTH_PARTITIONING = PartitionSpec("month", "date", "trunc(date, 'month')", "date")
# Placeholder partition value used when updating an unpartitioned table.
ROOT_PARTITION = ""


def user_bucket_partitioning(num_buckets: int) -> PartitionSpec:
    """Return a spec that hash-partitions by user, for tables with no time dimension.

    Buckets enable partition pruning and do not limit read parallelism.
    """
    return PartitionSpec(
        "bucket", "int", f"pmod(hash(user_id), {num_buckets})", "user_id"
    )


class StoredTable:
    """A keyed Parquet table that any Spark job can read from ``path``.

    An update stages the affected partitions in ``<path>.updates``, writes a pending manifest, and
    renames the partitions into place. If it is interrupted during the renames, readers already see
    the new data, and the next write completes the commit. Replaced data is kept as a backup in the
    update's ``old`` directory, which this class never cleans up. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partitioning: PartitionSpec | None = MONTH_PARTITIONING,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partitioning = partitioning
        self.columns = StructType.fromDDL(schema).names
        self._folders = [partitioning.column] if partitioning else []
        self._file_schema = schema
        if partitioning and partitioning.column not in self.columns:
            self._file_schema += f", {partitioning.column} {partitioning.sql_type}"
        self._updates = f"{path}.updates"
        self._pending = files.join(self._updates, "pending.json")

    def is_built(self) -> bool:
        """Return whether a full write of the table has completed."""
        manifest = files.read_json(self.spark, self._pending)
        has_pending_rewrite = bool(manifest) and ROOT_PARTITION in manifest["filled"]
        return has_pending_rewrite or files.exists(
            self.spark, files.join(self.path, "_SUCCESS")
        )

    def has_partitions(self) -> bool:
        """Return whether the stored or pending data uses this table's partition layout."""
        if manifest := files.read_json(self.spark, self._pending):
            return ROOT_PARTITION not in manifest["filled"]
        return files.has_entry_with_prefix(
            self.spark, self.path, f"{self.partitioning.column}="
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Empty before the first write."""
        df = self._scan(self.path)
        manifest = files.read_json(self.spark, self._pending)
        if manifest and (uncommitted := self._waiting(manifest)):
            staged_df = self._scan(files.join(self._updates, manifest["id"], "new"))
            is_current = (
                ~self.partitioning.among(uncommitted)
                if self.partitioning
                else lit(False)
            )
            df = df.filter(is_current).unionByName(staged_df)
        if partitions is not None:
            df = df.filter(self.partitioning.among(partitions))
        return df.select(*self.columns)

    def read_for_update(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Commit any pending update, then read the table. For use by the writer."""
        self.finish_update()
        return self.read(partitions)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table, sorting each file by key. ``rows`` must not read from this table."""
        self.finish_update()
        self._write(self._clustered(rows), self.path)

    def overwrite_in_order(self, rows: DataFrame) -> None:
        """Like ``overwrite``, but also sort across each partition's files. Scans ``rows`` twice."""
        self.finish_update()
        self._write(self._ordered(rows), self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.finish_update()
        self._write(self._clustered(rows), self.path, mode="append")

    def overwrite_partitions(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite ``partitions`` with ``rows``, which must all belong to those partitions."""
        if partitions:
            self._update(self._clustered(rows), partitions)

    def rewrite_in_order(self, rows: DataFrame) -> None:
        """Rewrite an unpartitioned table in key order. ``rows`` may read from this table."""
        self._update(self._ordered(rows), [ROOT_PARTITION])

    def replace(self, scope: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows that match ``scope`` on its columns, and insert ``rows``.

        The columns of ``scope`` must determine the partition, and ``rows`` must be within scope.
        ``scope`` is read several times, so it should be materialized.
        """
        partitions = self.partitioning.values_in(scope)
        existing_df = self.partitioning.add_to(self.read_for_update(partitions))
        retained_df = existing_df.join(
            broadcast_if_small(scope), scope.columns, "left_anti"
        )
        merged_df = retained_df.select(*self.columns).unionByName(
            rows.select(*self.columns)
        )
        self.overwrite_partitions(merged_df, partitions)

    def upsert(
        self, rows: DataFrame, if_matched: Mapping[str, Column] | None = None
    ) -> None:
        """Upsert ``rows``, which must be materialized and unique by key.

        Rows that match an existing key get the column overrides in ``if_matched``. Keys containing
        a null never match. A single shuffle both matches keys and lays out the output files,
        regardless of input size.
        """
        partitions = self.partitioning.values_in(rows)
        if not partitions:
            return
        target_df = self._placed(self.read_for_update(partitions)).withColumn(
            "_new", lit(False)
        )
        combined_df = target_df.unionByName(
            self._placed(rows).withColumn("_new", lit(True))
        )
        shuffle_columns = list(dict.fromkeys([*self._folders, *self.key]))
        key_window = Window.partitionBy(*shuffle_columns)
        is_matched = F.max("_new").over(key_window) != F.min("_new").over(key_window)
        for name in self.key:
            is_matched &= col(name).isNotNull()
        overrides = {
            name: when(col("_matched"), value).otherwise(col(name))
            for name, value in (if_matched or {}).items()
        }
        merged_df = (
            combined_df.repartitionByRange(*shuffle_columns)
            .withColumn("_matched", is_matched)
            .filter(col("_new") | ~col("_matched"))
            .withColumns(overrides)
        )
        self._update(merged_df.drop("_new", "_matched"), partitions)

    def _update(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        self.finish_update()
        update_id = uuid.uuid4().hex
        staging_dir = files.join(self._updates, update_id, "new")
        self._write(rows, staging_dir)
        written = [
            p
            for p in partitions
            if files.exists(self.spark, self._folder(staging_dir, p))
        ]
        emptied = [p for p in partitions if p not in written]
        manifest = {"id": update_id, "filled": written, "emptied": emptied}
        files.write_json(self.spark, self._pending, manifest)
        self.finish_update()

    def finish_update(self) -> None:
        """Commit the pending update, if any, by completing its remaining renames."""
        manifest = files.read_json(self.spark, self._pending)
        if not manifest:
            return
        staging_dir, backup_dir = (
            files.join(self._updates, manifest["id"], subdir)
            for subdir in ("new", "old")
        )
        for partition in self._waiting(manifest):
            target_dir = self._folder(self.path, partition)
            if files.exists(self.spark, target_dir):
                files.rename(
                    self.spark, target_dir, self._folder(backup_dir, partition)
                )
            if partition in manifest["filled"]:
                files.rename(
                    self.spark, self._folder(staging_dir, partition), target_dir
                )
        files.write_json(self.spark, self._pending, {})

    def _waiting(self, manifest: dict) -> list[str]:
        """Return the partitions of a pending update that may not be committed yet."""
        staging_dir = files.join(self._updates, manifest["id"], "new")
        staged = [
            p
            for p in manifest["filled"]
            if files.exists(self.spark, self._folder(staging_dir, p))
        ]
        return staged + manifest["emptied"]

    def _folder(self, root: str, partition: str) -> str:
        return files.join(root, *[f"{column}={partition}" for column in self._folders])

    def _scan(self, path: str) -> DataFrame:
        if not files.exists(self.spark, path):
            return create_small_df(self.spark, [], self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(path)

    def _placed(self, rows: DataFrame) -> DataFrame:
        projected_df = rows.select(*self.columns)
        return (
            self.partitioning.add_to(projected_df)
            if self.partitioning
            else projected_df
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Spark splits large ones across tasks."""
        return self._placed(rows).hint("rebalance", *self._folders)

    def _ordered(self, rows: DataFrame) -> DataFrame:
        return self._placed(rows).repartitionByRange(*self._folders, *self.key)

    def _write(self, rows: DataFrame, path: str, mode: str = "overwrite") -> None:
        (
            rows.sortWithinPartitions(*self._folders, *self.key)
            .write.option("partitionOverwriteMode", "static")
            .parquet(path, mode, partitionBy=self._folders or None)
        )
