"""Working data that outlives any executor, kept in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliomill.sources.files import join

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_FIELD = 16


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="foliomill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory, for when the caller gives no output path."""
    return join(get_scratch_dir(spark), f"foliomill-{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def is_small(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of ``table`` allows a broadcast. Assumes a flat schema."""
    string_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_lengths, lit(BYTES_PER_FIELD * len(table.columns)))
    (total_bytes,) = table.agg(zeroifnull(F.sum(row_bytes))).first()
    return total_bytes <= max_bytes


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``table`` fits in ``max_bytes``; otherwise leave it for a shuffle join.

    Estimating the size scans ``table``, so it should be materialized.
    """
    return broadcast(table) if is_small(table, max_bytes) else table


def lookup_table(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    return broadcast_if_small(materialize(df))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients.

    Converting via Arrow embeds the rows in the query plan, so reading them starts no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
