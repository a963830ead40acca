"""Helpers to list, read, write and rename files on Spark's configured Hadoop file system."""

import json
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, percent-encoded URI, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if `folder` doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_staging_path(path: str) -> str:
    """Return a unique hidden sibling of `path` for staging writes."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/_{name}.{uuid.uuid4().hex}"


def commit_staged_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Commit a staged write by renaming it to `path`, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} already exists and is never overwritten.")


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    commit_staged_path(spark, staging_path, path)


@dataclass(frozen=True)
class CommitLog:
    """A folder of small JSON commit records, versioned from 1. The latest holds the current state."""

    spark: SparkSession
    folder: str

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        names = list_names(self.spark, self.folder)
        return int(names[-1].removesuffix(".json")) if names else 0

    def read(self, version: int | None = None) -> dict:
        """Read the record for `version`, defaulting to the latest."""
        return json.loads(
            read_text(self.spark, self._path(version or self.latest_number()))
        )

    def append(self, record: dict) -> None:
        """Append a record atomically."""
        content = json.dumps(record, indent=1).encode()
        create(self.spark, self._path(self.latest_number() + 1), content)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
