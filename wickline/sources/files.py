"""Directory listings and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_VERSION_FILE_PATTERN = re.compile(r"version-(\d{10})\.json")
_RETAINED_VERSIONS = 8

# Cache class lookups, since each one is a round trip to the JVM.
_find_class = lru_cache(getattr)


def _get_java_class(spark: SparkSession, class_name: str) -> Any:
    return _find_class(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or mounted disk, so its `absolute_path` can be opened directly."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(entries):
        return []
    # Fetch all paths as a single "{path,path}" string to avoid one JVM call per entry.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        entries
    )
    parent = entries[0].getParent().toString().rstrip("/")
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def iterate_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a folder's entries. Suitable for very large folders."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def write_listing(spark: SparkSession, folder: str, target: str) -> None:
    """Write the NUL-terminated paths of a folder's entries to a new file, without loading them into Python."""
    target_fs, target_path = _get_fs_and_path(spark, target)
    stream = target_fs.create(target_path, False)
    try:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        if fs.exists(hadoop_path):
            paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                fs.listStatus(hadoop_path)
            )
            path_array = spark.sparkContext._gateway.new_array(
                _get_java_class(spark, "java.lang.Object"), len(paths)
            )
            _get_java_class(spark, "java.lang.System").arraycopy(
                paths, 0, path_array, 0, len(paths)
            )
            path_list = _get_java_class(spark, "java.util.Arrays").asList(path_array)
            _get_java_class(spark, "org.apache.commons.io.IOUtils").writeLines(
                path_list, "\0", stream, "UTF-8"
            )
    finally:
        stream.close()


def overwrite_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a fully written `source` file to `target`, replacing any existing file."""
    fs, target_path = _get_fs_and_path(spark, target)
    source_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(source)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    # A plain rename is much faster, but most file systems reject it if the target exists.
    if fs.rename(source_path, target_path):
        return
    renames = [(source_path, target_path)]
    gateway = spark.sparkContext._gateway
    if is_instance_of(gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        # The local file system stores checksums in sidecar files, which an overwriting rename doesn't move.
        renames.append(
            (fs.getChecksumFile(source_path), fs.getChecksumFile(target_path))
        )
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    for src, dst in renames:
        _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").rename(
            fs, src, dst, options
        )


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"could not publish {source} as {target}; is another job writing there?"
        )


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders that the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def publish_as(self, path: str) -> None:
        """Rename the folder to its final path, which must not already exist."""
        _rename(self._spark, self.path, path)
        self.path = path

    def remove(self) -> None:
        """Remove the folder immediately."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/version-{version:010d}.json"


def _list_document_versions(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_VERSION_FILE_PATTERN.fullmatch, list_names(spark, folder))
        if match
    ]


def save_document(spark: SparkSession, folder: str, document: dict) -> int:
    """Save a small JSON document as the folder's next version, and return the version number.

    Readers see the previous version until the new one is fully written.
    """
    version = max(_list_document_versions(spark, folder), default=0) + 1
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, staging_path, json.dumps(document).encode())
    _rename(spark, staging_path, _version_path(folder, version))
    return version


def load_document(
    spark: SparkSession, folder: str, version: int | None = None
) -> dict | None:
    """Load a version of the folder's document (the latest by default), or return None if it doesn't exist."""
    versions = [
        v for v in _list_document_versions(spark, folder) if version in (None, v)
    ]
    if not versions:
        return None
    fs, hadoop_path = _get_fs_and_path(spark, _version_path(folder, max(versions)))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class VersionedDocument:
    """A small, frequently updated document. Each instance prunes all but the last few of the versions it saved."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._saved: deque[int] = deque()

    def load(self) -> dict | None:
        """Load the latest version, or return None if there is none."""
        return load_document(self._spark, self._folder)

    def save(self, document: dict) -> None:
        """Save the document as the next version."""
        self._saved.append(save_document(self._spark, self._folder, document))
        if len(self._saved) > _RETAINED_VERSIONS:
            fs, hadoop_path = _get_fs_and_path(
                self._spark, _version_path(self._folder, self._saved.popleft())
            )
            fs.delete(hadoop_path, False)
