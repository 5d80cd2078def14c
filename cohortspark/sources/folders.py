"""Utilities for Hadoop-compatible file systems and the checkpoint folder shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file or folder's path, size and modification time, for change detection."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()}, {size_in_bytes(spark, path)} bytes at {status.getModificationTime()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder, creating it under `spark.checkpoint.dir` if needed.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_folder and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                configured_folder or tempfile.mkdtemp(prefix="cohortspark-")
            )
    return sc.getCheckpointDir()


def make_unique_path(folder: str, purpose: str) -> str:
    return join_path(folder, f"{purpose}-{uuid.uuid4().hex[:12]}")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder, for jobs with no explicit output folder."""
    return make_unique_path(get_checkpoint_folder(spark), purpose)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary folder path and delete it recursively on exit."""
    path = new_run_folder(spark, "scratch")
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
