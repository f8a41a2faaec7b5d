"""Parquet readers with schema enforcement, and full-table writers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, timestamp_seconds

from foliomill.functions.dates import utc_date
from foliomill.functions.reshape import quoted
from foliomill.sources.files import table_path
from foliomill.sources.rules import MissingColumnError
from foliomill.sources.tables import PanelSpec, TableSpec


def require_columns(df: DataFrame, spec: TableSpec) -> None:
    actual_columns = set(df.columns)
    if missing := [name for name in spec.columns if name not in actual_columns]:
        raise MissingColumnError(spec.name, missing)


def coerce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and reorder columns to match the declared schema, keeping extra columns at the end.

    Raises ``MissingColumnError`` if a declared column is missing. Values that can't be cast become
    null and are then reported by the table's validation rules.
    """
    require_columns(df, spec)
    actual_types = dict(df.dtypes)
    declared_cols = [
        (
            name
            if actual_types[name] == sql_type
            else col(name).try_cast(sql_type).alias(name)
        )
        for name, sql_type in spec.columns.items()
    ]
    extra_cols = [quoted(name) for name in actual_types if name not in spec.columns]
    return df.select(*declared_cols, *extra_cols)


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``folder`` and coerce it to the declared schema.

    The schema is validated against the files rather than passed to the reader, which would
    silently fill a missing column with nulls.
    """
    return coerce_schema(spark.read.parquet(table_path(folder, spec.name)), spec)


def read_export(spark: SparkSession, folder: str, spec: PanelSpec) -> DataFrame:
    """Read a raw table exported by a tool such as pandas and coerce it to the declared schema.

    Exports have no ingestion timestamp, so ``received_at`` is set to the current time. Dates may be
    stored as nanosecond timestamps, which Spark can only read as longs.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = session.read.parquet(table_path(folder, spec.name))
    if dict(df.dtypes).get(spec.period) == "bigint":
        epoch_seconds = expr(f"{spec.period} DIV 1000000000")
        df = df.withColumn(spec.period, utc_date(timestamp_seconds(epoch_seconds)))
    return coerce_schema(df.withColumn("received_at", current_timestamp()), spec)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` in ``folder``, and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed(
    df: DataFrame, spec: PanelSpec, table_name: str, n_buckets: int
) -> DataFrame:
    """Overwrite a catalog table with the current rows in ``df``, bucketed by entity, and return it.

    Windows, monthly features and joins keyed by entity then need no shuffle, which helps when many
    reports read the same snapshots.
    """
    (
        df.repartition(n_buckets, spec.entity)
        .write.bucketBy(n_buckets, spec.entity)
        .sortBy(*spec.key)
        .saveAsTable(table_name, format="parquet", mode="overwrite")
    )
    return df.sparkSession.table(table_name)
