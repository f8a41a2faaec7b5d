"""Streaming sources: a landing directory, or a replay of a stored table."""

from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros, zeroifnull

from foliomill.sources import files
from foliomill.sources.parquet import coerce_schema
from foliomill.sources.tables import PanelSpec

# Small row groups let all cores read in parallel when a batch has only a few files.
ROW_GROUP_BYTES = 2 * 2**20


@dataclass(frozen=True)
class ReplayConfig:
    """Settings for replaying a table in micro-batches of whole files, up to ``batch_bytes`` each.

    If ``spans`` is set, rows added since the last run are first staged once, split into that many
    arrival-time ranges, so even a single file is replayed over several batches. Otherwise the table
    is streamed in place, which suits a large directory of immutable files.
    """

    spans: int | None = 3
    batch_bytes: int = 64 * 2**30


DEFAULT_REPLAY_CONFIG = ReplayConfig()


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: PanelSpec,
    files_per_batch: int | None = None,
    batch_bytes: int = DEFAULT_REPLAY_CONFIG.batch_bytes,
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir``, oldest first, with the declared schema.

    A batch is limited to ``files_per_batch`` if that is given, and otherwise to ``batch_bytes``.
    """
    reader = spark.readStream.schema(spec.schema())
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec,
    work_dir: str,
    config: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a feed's history.

    Runs that share a ``work_dir`` use the same source and emit each row once, however the table
    grows in between. A checkpoint is tied to its source, so ``work_dir`` can't switch sources.
    """
    table_path = files.table_path(data_dir, spec.name)
    source_path = (
        files.join(work_dir, "delivery-*", "span=*") if config.spans else table_path
    )
    metadata_path = files.join(work_dir, "source.json")
    source_id = "spans" if config.spans else table_path
    if (previous_source_id := files.read_json(spark, metadata_path)) is None:
        files.write_json(spark, metadata_path, source_id)
    elif previous_source_id != source_id:
        raise ValueError(
            f"The stream in {work_dir} reads {previous_source_id} and can't go on with {source_id}"
        )
    if not config.spans:
        return read_landing_stream(
            spark, source_path, spec, batch_bytes=config.batch_bytes
        )
    span_bytes = (
        _stage_new_rows(spark, table_path, spec, work_dir, config.spans) // config.spans
        + 1
    )
    return read_landing_stream(
        spark, source_path, spec, batch_bytes=min(span_bytes, config.batch_bytes)
    )


def _stage_new_rows(
    spark: SparkSession, table_path: str, spec: PanelSpec, work_dir: str, num_spans: int
) -> int:
    """Stage any new rows as an increment, and return the latest increment's size in bytes.

    An increment is committed and streamed only after its manifest, which records the table's file
    listing at staging time, has been written.
    """

    def manifest_path(index: int) -> str:
        return files.join(work_dir, f"receipt-{index}.json")

    def increment_path(index: int) -> str:
        return files.join(work_dir, f"delivery-{index}")

    manifests = list(
        takewhile(bool, (files.read_json(spark, manifest_path(n)) for n in count()))
    )
    seen_files = manifests[-1]["files"] if manifests else {}
    current_files = files.listing(spark, table_path)
    if current_files.items() <= seen_files.items():
        return manifests[-1]["bytes"] if manifests else 0

    is_append_only = seen_files.items() <= current_files.items()
    paths = (
        sorted(current_files.keys() - seen_files.keys())
        if is_append_only
        else sorted(current_files)
    )
    new_df = coerce_schema(spark.read.parquet(*paths), spec).select(*spec.columns)
    if not is_append_only:
        # Files were rewritten or moved, so find new rows by diffing against the staged data.
        reader = spark.read.schema(spec.schema()).option("recursiveFileLookup", True)
        new_df = new_df.exceptAll(
            reader.parquet(*map(increment_path, range(len(manifests))))
        )
    _write_split_by_arrival(new_df, increment_path(len(manifests)), num_spans)
    size_bytes = files.size(spark, increment_path(len(manifests)))
    files.write_json(
        spark,
        manifest_path(len(manifests)),
        {"files": current_files, "bytes": size_bytes},
    )
    return size_bytes


def _write_split_by_arrival(df: DataFrame, path: str, num_spans: int) -> None:
    """Write ``df`` as ``num_spans`` partitions of similar size, by ``received_at`` range."""
    arrival_micros = zeroifnull(unix_micros("received_at"))
    quantiles = [span / num_spans for span in range(1, num_spans + 1)]
    (upper_bounds,) = df.agg(percentile_approx(arrival_micros, quantiles)).first()
    span = sum(
        [(arrival_micros > bound).cast("int") for bound in (upper_bounds or [])[:-1]],
        lit(0),
    )
    writer = df.withColumn("span", span).write.option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite", "span")
    # The file source orders by modification time, but the partitions were written in parallel.
    files.touch_in_order(df.sparkSession, sorted(files.listing(df.sparkSession, path)))
