"""Tests for stored tables, the shared scratch directory and size-checked broadcasts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, repeat

from foliomill.sources import files, scratch
from foliomill.sources.changelog import ChangeLog
from foliomill.sources.stored import StoredTable, user_bucket_partitioning
from tests.rows import month, get_file_mtimes

SCHEMA = "user_id string, date date, aum double"
JANUARY = month(0)
FEBRUARY = month(1)
MARCH = month(2)
STORED_ROWS = [("a", JANUARY, 1.0), ("a", FEBRUARY, 2.0), ("b", FEBRUARY, 3.0)]


@pytest.fixture
def rows(spark):
    return lambda *values: scratch.create_small_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(
        spark, str(tmp_path / "a table.parquet"), SCHEMA, ["user_id", "date"]
    )
    assert table.read().isEmpty() and not table.is_built()
    table.overwrite(rows(*STORED_ROWS))
    return table


def test_upsert_rewrites_only_affected_partitions(table, rows):
    january_dir = Path(table.path) / f"month={JANUARY}"
    mtimes_before = {file: file.stat().st_mtime_ns for file in january_dir.iterdir()}
    table.upsert(rows(("b", FEBRUARY, 4.0), ("c", MARCH, 5.0)))
    assert sorted(table.read().collect()) == [
        *STORED_ROWS[:2],
        ("b", FEBRUARY, 4.0),
        ("c", MARCH, 5.0),
    ]
    assert {
        file: file.stat().st_mtime_ns for file in january_dir.iterdir()
    } == mtimes_before
    assert table.is_built()


def test_upsert_plan_has_one_shuffle_and_no_join(table, rows, monkeypatch, capsys):
    monkeypatch.setattr(table, "_update", lambda df, partitions: df.explain())
    table.upsert(rows(("b", FEBRUARY, 4.0)))
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_upsert_applies_if_matched_only_to_matched_rows(table, rows):
    table.append(
        rows((None, FEBRUARY, 6.0), ("a", FEBRUARY, 7.0), ("b", FEBRUARY, 8.0))
    )
    updates_df = rows(("b", FEBRUARY, 4.0), ("c", FEBRUARY, 5.0), (None, FEBRUARY, 9.0))
    table.upsert(updates_df, if_matched={"aum": -col("aum")})
    assert sorted(row.aum for row in table.read().collect()) == [-4, 1, 2, 5, 6, 7, 9]


def test_replace_can_leave_partition_empty(spark, table, rows):
    table.replace(rows(*STORED_ROWS[:2]).drop("aum"), rows())
    assert table.read().collect() == STORED_ROWS[2:]
    assert spark.read.parquet(table.path).count() == 1


def test_overwrite_drops_partitions_without_new_rows(table, rows):
    table.overwrite(rows(("c", MARCH, 5.0)))
    assert table.read().collect() == [("c", MARCH, 5.0)]


def test_upsert_writes_once_and_backs_up_old_partition(table, rows, monkeypatch):
    write_calls = []
    original_write = StoredTable._write
    monkeypatch.setattr(
        StoredTable, "_write", lambda *args: write_calls.append(original_write(*args))
    )
    table.upsert(rows(("b", FEBRUARY, 4.0)))
    assert len(write_calls) == 1
    (backup,) = Path(f"{table.path}.updates").glob("*/old/*")
    assert sorted(table.spark.read.parquet(str(backup)).collect()) == STORED_ROWS[1:]


def fail_after_renames(max_renames: int, patch: pytest.MonkeyPatch) -> None:
    completed_renames = []
    original_rename = files.rename

    def rename_or_fail(*args):
        if len(completed_renames) == max_renames:
            raise InterruptedError
        completed_renames.append(original_rename(*args))

    patch.setattr(files, "rename", rename_or_fail)


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_upsert_is_recovered(table, rows, monkeypatch, renames):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_renames(renames, patch)
        table.upsert(rows(("a", JANUARY, 0.0), ("b", FEBRUARY, 4.0)))
    expected = [("a", JANUARY, 0.0), STORED_ROWS[1], ("b", FEBRUARY, 4.0)]
    assert sorted(table.read().collect()) == expected
    table.upsert(rows(("c", MARCH, 5.0)))
    assert sorted(table.read().collect()) == [*expected, ("c", MARCH, 5.0)]


def test_unpartitioned_table_recovers_from_interrupted_swap(
    spark, tmp_path, rows, monkeypatch
):
    table = StoredTable(
        spark, str(tmp_path / "flat.parquet"), SCHEMA, ["user_id", "date"], None
    )
    table.overwrite_in_order(rows(*STORED_ROWS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_renames(1, patch)
        table.rewrite_in_order(table.read().filter("aum > 1"))
    assert table.is_built() and table.read().collect() == STORED_ROWS[1:]
    assert table.read_for_update().collect() == STORED_ROWS[1:]


def test_change_log_is_append_only_until_compaction(spark, tmp_path, rows):
    log = ChangeLog(spark, str(tmp_path / "log"), SCHEMA, ["user_id", "date"])
    log.upsert(rows(*STORED_ROWS))
    log.compact()
    mtimes_before = get_file_mtimes(tmp_path / "log")
    log.upsert(rows(("b", FEBRUARY, 0.5)))
    expected = [*STORED_ROWS[:2], ("b", FEBRUARY, 0.5)]
    assert sorted(log.read().collect()) == expected
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "log").items()

    log.compact()
    assert (
        sorted(spark.read.parquet(log.stored.path).select(log.columns).collect())
        == expected
    )
    (unchanged,) = mtimes_before.items() & get_file_mtimes(tmp_path / "log").items()
    assert unchanged[0].parent.name == f"month={JANUARY}"


def test_lookup_reads_only_buckets_of_requested_users(spark, tmp_path, rows):
    def open_log(n_buckets: int) -> ChangeLog:
        return ChangeLog(
            spark,
            str(tmp_path / "log"),
            SCHEMA,
            ["user_id"],
            user_bucket_partitioning(n_buckets),
        )

    open_log(5).upsert(rows(*[(f"user {i}", JANUARY, 1.0) for i in range(50)]))
    for file in get_file_mtimes(tmp_path / "log"):
        if "user 7" not in pq.ParquetFile(file).read()["user_id"].to_pylist():
            file.write_text("made-up damage, which would fail any scan of this file")
    lookup_df = rows(("user 7", JANUARY, 1.0))
    assert open_log(5).lookup(lookup_df, ["user_id"]).collect() == lookup_df.collect()
    with pytest.raises(ValueError, match="is partitioned by"):
        open_log(6).upsert(lookup_df)


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"rows": [1, ')
    assert files.read_json(spark, str(tmp_path / "cut.json")) is None
    with pytest.raises(FileNotFoundError):
        files.read_required_json(spark, str(tmp_path / "cut.json"))


def test_scratch_data_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first = scratch.new_scratch_path(spark, "test")
    second = scratch.new_scratch_path(spark, "test")
    assert first != second and Path(first).parent == Path(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = scratch.materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and df.count() == 3
    )


@pytest.mark.parametrize(("text_length", "hinted"), [(10, True), (10_000, False)])
def test_broadcasts_only_below_size_threshold(spark, capsys, text_length, hinted):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
    scratch.broadcast_if_small(lookup_df, max_bytes=1_000).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) is hinted
