"""Helpers for folder listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a folder, or nothing if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        yield status.getPath().getName()


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def encode_folder_name(text: str) -> str:
    """Encode ``text`` as a collision-free, non-hidden folder name that is safe from path traversal."""
    return re.sub(r"^[._]|[^A-Za-z0-9._-]", lambda match: f"~{ord(match[0]):x}~", text)


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of a large one."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def commit_staged_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a fully staged file or folder to ``path``, failing if the destination exists."""
    fs, source = _resolve_path(spark, staging_path)
    _, target = _resolve_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    if not fs.rename(source, target):
        raise OSError(f"could not rename {staging_path} to {path}")


@dataclass(frozen=True)
class Journal:
    """A log of sequentially numbered JSON files in a folder. The latest entry is the current state.

    Entries are written atomically, so an entry can serve as the commit record for data written before it.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        length = self._length()
        return (
            json.loads(read_bytes(self.spark, self._path(length))) if length else None
        )

    def append(self, entry: dict) -> None:
        """Atomically append ``entry``, making it the current state."""
        staging_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        write_text(self.spark, staging_path, json.dumps(entry, indent=1))
        commit_staged_path(self.spark, staging_path, self._path(self._length() + 1))

    def settle(self, create_initial_entry: Callable[[], dict]) -> dict:
        """Return the current state, initializing it with ``create_initial_entry`` only if the journal is empty."""
        if self.latest() is None:
            self.append(create_initial_entry())
        return self.latest()

    def _path(self, sequence_number: int) -> str:
        return f"{self.folder}/{sequence_number:010d}.json"

    def _length(self) -> int:
        """Count the entries. Sequence numbers are contiguous, so a binary search avoids listing a long history."""

        def is_unused(sequence_number: int) -> bool:
            return not exists(self.spark, self._path(sequence_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
