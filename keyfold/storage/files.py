"""Helpers for listing folders and reading and writing small JSON records on Spark's configured file systems.

Nothing here overwrites existing files. The only function that deletes, ``delete_if_owned``, is limited to paths
created by this process, so no argument, setting or stored record can make the library remove anything else.
"""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

from keyfold.errors import StateError

_made_in_this_run: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def allocate_unique_folder(parent: str, label: str) -> str:
    """Return a unique folder path under ``parent``, owned by this process. The folder is created on first write."""
    path = f"{parent.rstrip('/')}/{re.sub('[^A-Za-z0-9_-]', '-', label)}-{uuid.uuid4().hex}"
    _made_in_this_run.add(path)
    return path


def delete_if_owned(spark: SparkSession, path: str) -> None:
    """Delete ``path`` only if this process created it."""
    if path in _made_in_this_run:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        _made_in_this_run.discard(path)


def read_record(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Create a JSON file atomically. Raises StateError if the file already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise StateError(f"another writer created {path} first")
    _made_in_this_run.add(path)
