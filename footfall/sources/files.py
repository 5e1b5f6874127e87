"""File system utilities that resolve any path through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

_SUCCESS_MARKER = "_SUCCESS"
_RETIRED = "_RETIRED"
_SPARK_OUTPUT_GLOB = "{part-*,_*,*=*,.*.crc,.spark-staging-*}"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a committed Spark output that has not been marked stale."""
    return _exists(spark, f"{path}/{_SUCCESS_MARKER}") and not _exists(
        spark, f"{path}/{_RETIRED}"
    )


def mark_stale(spark: SparkSession, path: str, reason: str) -> None:
    """Mark a committed output as stale until it is rewritten. Its files are kept, but readers reject them."""
    if is_committed(spark, path):
        write_text_file(spark, f"{path}/{_RETIRED}", reason)


def require_not_stale(spark: SparkSession, path: str) -> None:
    """Raise ValueError if `path` has been marked stale."""
    if _exists(spark, f"{path}/{_RETIRED}"):
        raise ValueError(
            f"{path} is out of date: {read_text_file(spark, f'{path}/{_RETIRED}')}"
        )


class VersionRetention:
    """Retention policy that keeps only the latest output versions written by the current job.

    Directories from other runs are never modified. An expired directory and its marker files remain in place.
    """

    def __init__(self, spark: SparkSession, max_versions: int | None):
        if max_versions is not None and max_versions < 2:
            raise ValueError(
                "keep at least 2 versions, as readers may still be using the one before"
            )
        self._spark = spark
        self._keep = max_versions
        self._versions = deque([[]])

    def add(self, path: str, is_new_version: bool = True) -> None:
        """Register a written directory as a new version or as part of the latest one, and expire old versions."""
        if is_new_version:
            self._versions.append([])
        self._versions[-1].append(path)
        while self._keep and len(self._versions) > self._keep:
            for expired_path in self._versions.popleft():
                mark_stale(
                    self._spark,
                    expired_path,
                    f"only the last {self._keep} versions are kept",
                )
                fs, hadoop_path = get_fs_and_path(self._spark, expired_path)
                for status in fs.listStatus(hadoop_path):
                    if status.getPath().getName().startswith("part-"):
                        fs.delete(status.getPath(), False)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names under `path`, or an empty list if it does not exist."""
    return sorted(status.getPath().getName() for status in _glob(spark, f"{path}/*"))


def list_committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subdirectories of `path` that have a `_SUCCESS` marker."""
    return sorted(
        status.getPath().getParent().getName()
        for status in _glob(spark, f"{path}/*/{_SUCCESS_MARKER}")
    )


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with Parquet dictionary encoding disabled for vector elements, which rarely repeat."""
    vector_cols = (
        name for name, dtype in df.dtypes if dtype in ("array<float>", "array<double>")
    )
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{name}.list.element": "false"
            for name in vector_cols
        }
    )


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites a previous Spark output at `path`.

    Raises FileExistsError if `path` contains anything else, or if `df` reads from it.
    """
    spark = df.sparkSession
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        n_entries, n_spark_entries = (
            len(_glob(spark, f"{path}/{pattern}"))
            for pattern in ("*", _SPARK_OUTPUT_GLOB)
        )
        if n_entries > n_spark_entries or fs.getFileStatus(hadoop_path).isFile():
            raise FileExistsError(
                f"{path} holds something other than an earlier output, so it is not replaced"
            )
        prefix = fs.makeQualified(hadoop_path).toUri().toString()
        if any(input_file.startswith(f"{prefix}/") for input_file in df.inputFiles()):
            raise FileExistsError(f"{path} is an input of what would replace it")
    return create_writer(df).mode("overwrite")


def write_single_file(
    df: DataFrame, path: str, staging_dir: str, header: str, separator: str, footer: str
) -> None:
    """Write a string column to a single file at `path`, in no guaranteed order.

    Tasks write part files to a new directory under `staging_dir`. These are streamed into a hidden temporary file that
    atomically replaces the target, so no process holds more than a buffer and readers never see a partial file.
    """
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    copy_large = spark._jvm.org.apache.commons.io.IOUtils.copyLarge
    (fs, target_path), (staging_fs, staging_path) = get_fs_and_path(
        spark, path
    ), get_fs_and_path(spark, f"{staging_dir}/{write_id}")
    if fs.isDirectory(target_path):
        raise FileExistsError(f"{path} is a folder, so it is not replaced")
    df.write.text(staging_path.toString(), compression="none", lineSep=separator)
    temp_path = hadoop_fs.Path(target_path.getParent(), f"_{write_id}")
    try:
        parts = [
            part
            for part in staging_fs.listStatus(staging_path)
            if part.getPath().getName().startswith("part-")
        ]
        with closing(fs.create(temp_path, False)) as output_stream:
            output_stream.write(bytearray(header.encode()))
            for i, part in enumerate(part for part in parts if part.getLen()):
                output_stream.write(bytearray(separator.encode() if i else b""))
                with closing(staging_fs.open(part.getPath())) as input_stream:
                    copy_large(
                        input_stream,
                        output_stream,
                        0,
                        part.getLen() - len(separator.encode()),
                    )
            output_stream.write(bytearray(footer.encode()))
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileUtil.rename(fs, temp_path, target_path, rename_options)
    finally:
        fs.delete(temp_path, False)
        staging_fs.delete(staging_path, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at `path`, without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
