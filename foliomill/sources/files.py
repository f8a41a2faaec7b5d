"""Path, file and small JSON document helpers for any Hadoop-compatible file system."""

import json
import time
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join segments onto a path or URI. ``pathlib`` would collapse the double slash after a scheme."""
    return "/".join([str(folder).rstrip("/"), *names])


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, which may be a single file or a directory."""
    return join(folder, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_entry_with_prefix(spark: SparkSession, folder: str, prefix: str) -> bool:
    """Return whether ``folder`` exists and has a direct child whose name starts with ``prefix``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path, glob_filter)) > 0


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def listing(spark: SparkSession, path: str) -> dict[str, str]:
    """List data files at or under ``path``, mapping each to a ``size@mtime`` signature."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing at {path}")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    signatures_df = files_df.selectExpr(
        "path", "concat(length, '@', unix_millis(modificationTime))"
    )
    return dict(signatures_df.collect())


def touch_in_order(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times on the files, ending at the current time."""
    for mtime_ms, path in enumerate(
        paths, time.time_ns() // 1_000_000 - len(paths) + 1
    ):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    content = json.dumps(document, indent=2).encode("utf-8")
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file. Return None if it is missing or malformed, e.g. after a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_required_json(spark: SparkSession, path: str) -> Any:
    document = read_json(spark, path)
    if document is None:
        raise FileNotFoundError(f"No complete document at {path}")
    return document


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
