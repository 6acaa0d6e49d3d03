"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.getClass().getSimpleName() in ("LocalFileSystem", "ProxyLocalFileSystem"):
        # Bypass the hidden checksum files, which would make a hand-edited manifest unreadable.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_location(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths resolve to the same fully qualified path."""
    resolved = (_resolve_hadoop_path(spark, path) for path in paths)
    qualified = (fs.makeQualified(hadoop_path) for fs, hadoop_path in resolved)
    return len({hadoop_path.toString().rstrip("/") for hadoop_path in qualified}) == 1


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subfolders of ``parent`` that contain ``file_name``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{file_name}")
    statuses = fs.globStatus(pattern) or []
    return [status.getPath().getParent().getName() for status in statuses]


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path ends in ``.parquet`` or contains Parquet files at any depth."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    reader = spark.read.format("binaryFile").options(pathGlobFilter="*.parquet")
    return bool(reader.load(path, recursiveFileLookup=True).inputFiles())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False)
    )


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by :func:`make_temporary_folder`. No-op for any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of newly written part files to match their actual format."""
    _rename_matching(
        spark, f"{folder}/*{old}", lambda name: name.removesuffix(old) + new
    )


def strip_partition_prefixes(spark: SparkSession, folder: str, column: str) -> None:
    """Rename newly written partition folders from ``column=value`` to ``value``."""
    _rename_matching(
        spark, f"{folder}/{column}=*", lambda name: name.removeprefix(f"{column}=")
    )


def _rename_matching(
    spark: SparkSession, pattern: str, new_name: Callable[[str], str]
) -> None:
    folder, _, name_pattern = pattern.rpartition("/")
    listing_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    # Rename through the path's own (non-raw) file system so that checksum files are moved too.
    fs = hadoop_path.getFileSystem(listing_fs.getConf())
    for status in listing_fs.listStatus(hadoop_path):
        path = status.getPath()
        if fnmatchcase(name := path.getName(), name_pattern):
            new_path = spark._jvm.org.apache.hadoop.fs.Path(hadoop_path, new_name(name))
            if not fs.rename(path, new_path):
                raise OSError(f"{name} could not be renamed in {folder}")
