"""Immutable, versioned outputs.

Jobs never overwrite data. Each write creates a new numbered directory, then an empty commit marker next to it, and
readers see only committed directories. A rerun therefore replaces its output atomically, an interrupted run leaves the
previous version readable, and partial writes are never visible. Retention is left to the storage lifecycle policy.

A table updated by a stream gains a version every minute. After the first few hundred, versions are grouped into
*buckets*, subdirectories of that many versions each, so finding the latest ones never requires a full listing.
"""

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sunweave import storage

VERSIONS_PER_BUCKET = 256

_DONE_MARKER = ".done"
_VERSION_NAME_PATTERN = re.compile(r"[a-z]+(\d{8})-(\w+)")
_build_locks: dict[str, threading.Lock] = {}


class MissingOutputError(FileNotFoundError):
    """Raised when a required upstream output has no committed version."""


@dataclass(frozen=True)
class Version:
    """A committed version directory. The tag identifies the inputs that produced it."""

    path: str
    tag: str
    number: int


def compute_fingerprint(*inputs) -> str:
    """Hash an output's settings and input tags into a deterministic tag."""
    return hashlib.sha256(
        json.dumps(inputs, sort_keys=True, default=repr).encode()
    ).hexdigest()[:16]


class VersionedOutput:
    """The version history of a single output."""

    prefix = "v"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._known_shelf = 0

    def finished(self, after: int = 0) -> list[Version]:
        """List the committed versions numbered above ``after``, oldest first."""
        buckets = range(after // VERSIONS_PER_BUCKET, self._top_shelf() + 1)
        return [
            version
            for bucket in buckets
            for version in self._finished_on(bucket)
            if version.number > after
        ]

    def recent(self) -> list[Version]:
        """List the committed versions among the last few hundred."""
        return self.finished(after=max(0, self._top_shelf() - 1) * VERSIONS_PER_BUCKET)

    def newest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        versions_by_bucket = map(self._finished_on, range(self._top_shelf(), -1, -1))
        return next((versions[-1] for versions in versions_by_bucket if versions), None)

    def n_started(self) -> int:
        """Return the highest version number in use, including uncommitted versions."""
        bucket = self._top_shelf()
        names = storage.list_names(
            self.spark, self._shelf_path(bucket), f"{self.prefix}[0-9]*"
        )
        return max(
            (
                int(match[1])
                for match in map(_VERSION_NAME_PATTERN.match, names)
                if match
            ),
            default=bucket * VERSIONS_PER_BUCKET,
        )

    def current(self) -> Version:
        """Return the latest committed version, or raise :class:`MissingOutputError` if there is none."""
        latest_version = self.newest()
        if not latest_version:
            raise MissingOutputError(f"no finished output in {self.folder}")
        return latest_version

    def is_current(self, tag: str) -> bool:
        """Return whether the latest committed version has this tag."""
        latest_version = self.newest()
        return latest_version is not None and latest_version.tag == tag

    def publish(
        self, write_fn: Callable[[str], None], tag: str | None = None
    ) -> Version:
        """Call ``write_fn`` with a new directory path and, on success, commit it as the current version."""
        tag = tag or uuid.uuid4().hex[:16]
        number = self.n_started() + 1
        bucket_path = self._shelf_path(number // VERSIONS_PER_BUCKET)
        version = Version(f"{bucket_path}/{self.prefix}{number:08d}-{tag}", tag, number)
        write_fn(version.path)
        storage.touch(self.spark, version.path + _DONE_MARKER)
        return version

    def ensure(self, write_fn: Callable[[str], None], tag: str) -> bool:
        """Publish unless the current version already has this tag. Return whether a version was written."""
        with _build_locks.setdefault(self.folder, threading.Lock()):
            if self.is_current(tag):
                return False
            self.publish(write_fn, tag)
            return True

    def _shelf_path(self, bucket: int) -> str:
        return (
            f"{self.folder}/{self.prefix}_from{bucket * VERSIONS_PER_BUCKET:08d}"
            if bucket
            else self.folder
        )

    def _top_shelf(self) -> int:
        bucket = self._known_shelf
        while storage.exists(self.spark, self._shelf_path(bucket + 1)):
            bucket += 1
        self._known_shelf = bucket
        return bucket

    def _finished_on(self, bucket: int) -> list[Version]:
        path = self._shelf_path(bucket)
        markers = storage.list_names(
            self.spark, path, f"{self.prefix}[0-9]*{_DONE_MARKER}"
        )
        matches = filter(
            None,
            (
                _VERSION_NAME_PATTERN.fullmatch(marker.removesuffix(_DONE_MARKER))
                for marker in markers
            ),
        )
        return [
            Version(f"{path}/{match[0]}", match[2], int(match[1])) for match in matches
        ]


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the current version's directory if ``path`` is a versioned output, otherwise ``path`` itself."""
    output = VersionedOutput(spark, path)
    return output.current().path if output.n_started() else path


def compute_input_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the data at ``path`` by its version tag, or else by file paths, sizes and modification times."""
    if latest_version := VersionedOutput(spark, path).newest():
        # Outputs written together, such as the sides of a split, share a tag, so include the directory name.
        return compute_fingerprint(
            latest_version.tag,
            storage.absolute_path(spark, str(path)).rpartition("/")[2],
        )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return compute_fingerprint(
        *files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
