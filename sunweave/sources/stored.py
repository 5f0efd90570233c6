"""Snapshot, append-only and upsert Parquet tables, built on :mod:`sunweave.sources.versions`."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from sunweave import storage
from sunweave.operators.lookup import Lookup, split_by_bloom_filter
from sunweave.schema import to_ddl
from sunweave.session import run_concurrently
from sunweave.sources.versions import Version, VersionedOutput

_COMPACTED_PREFIX = "compacted_"
_PARTITION_COLUMN = "part"
_MANIFEST_FILE = "_contents.json"
# Day and ID range partitions wrap around at this limit, which bounds the metadata listed and collected per table.
_MAX_PARTITIONS = 4096
# Spark automatically broadcasts the keys of updates below this size.
_SMALL_UPDATE_BYTES = 2**22


def day_partition_sql(column: str) -> str:
    """Return a SQL expression that partitions by day. Null timestamps go to partition 0."""
    return f"nvl(pmod(unix_date(date({column})), {_MAX_PARTITIONS}), 0)"


def range_partition_sql(column: str, width: int = 2**26) -> str:
    """Return a SQL expression that partitions by ranges of ``width`` IDs. Suits IDs that arrive roughly in order."""
    return f"pmod({column} div {width}, {_MAX_PARTITIONS})"


def hash_partition_sql(column: str, num_partitions: int = 16) -> str:
    """Return a SQL expression that hashes ``column`` into ``num_partitions`` partitions."""
    return f"pmod(hash({column}), {num_partitions})"


class SnapshotTable(VersionedOutput):
    """A table in which every version is a full snapshot."""

    def write(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``df`` as the current version and return a DataFrame that reads it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(df.write.parquet, tag).path
        )

    def build_once(self, build_fn: Callable[[], DataFrame], tag: str) -> bool:
        """Write the result of ``build_fn`` unless the current version has this tag. Return whether it was built."""
        return self.ensure(
            lambda path: storage.write_compact_parquet(build_fn(), path), tag
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.read.parquet(self.current().path)


class AppendTable(VersionedOutput):
    """An append-only table in which every version adds rows."""

    prefix = "added"

    def has(self, tag: str) -> bool:
        """Return whether a batch with this tag is already committed. Only recent batches can be replayed."""
        return any(version.tag == tag for version in self.recent())

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``. Replaying a batch with the same tag is a no-op."""
        if not (tag and self.has(tag)):
            self.publish(df.write.parquet, tag)

    def append_new(self, df: DataFrame, source_cols: Sequence[str]) -> None:
        """Append the rows from new sources, such as files. A ledger next to each version records its sources."""
        sources_df, ledger_paths = df.select(*source_cols).distinct(), [
            f"{version.path}.ledger" for version in self.finished()
        ]
        if ledger_paths := [
            ledger_path
            for ledger_path in ledger_paths
            if storage.exists(self.spark, ledger_path)
        ]:
            ingested_df = self.spark.read.schema(sources_df.schema).parquet(
                *ledger_paths
            )
            new_sources = Lookup(
                sources_df.join(ingested_df, list(source_cols), "left_anti"),
                source_cols,
            )
            sources_df, df = new_sources.table, new_sources.attach(df, "left_semi")

        def write_version(path: str) -> None:
            run_concurrently(
                self.spark,
                lambda: df.write.parquet(path),
                lambda: sources_df.write.parquet(f"{path}.ledger"),
            )

        self.publish(write_version)

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self.spark.read.parquet(
            *(version.path for version in self.finished() or [self.current()])
        )


class KeyedTable(VersionedOutput):
    """A merge-on-read table with one row per key, where the latest write wins. Keys must not be null.

    The table is partitioned by the expression ``partition_sql``; a key must never change partition. An update writes
    only the changed rows and reads only their partitions. Each partition is compacted independently after
    ``compact_after`` updates, which also purges the rows that fail the SQL predicate ``keep``; readers never see those
    rows. Each version's manifest lists the directories of every partition, so readers need only the latest manifest.
    """

    prefix = "changed"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition_sql: str = "0",
        keep: str = "true",
        compact_after: int = 30,
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.part = partition_sql
        self.keep = keep
        self.compact_after = compact_after

    def batch(self, tag: str | None) -> Version | None:
        """Return the recent version with this tag, or None if there is none."""
        return next((version for version in self.recent() if version.tag == tag), None)

    def create(self, build_fn: Callable[[], DataFrame], rebalance: bool = True) -> None:
        """Initialize the table with the result of ``build_fn``, unless it already exists.

        ``rebalance`` is unnecessary when each task already holds rows of only a few table partitions.
        """
        if not self.newest():
            self._write(build_fn(), "initial", rebalance=rebalance)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a batch with the same tag is a no-op."""
        if self.batch(tag):
            return
        version = self._write(df, tag)
        to_compact = [
            partition
            for partition, dirs in self._contents(version)[1].items()
            if len(dirs) > self.compact_after
        ]
        if to_compact:
            self._write(
                self.read(to_compact),
                _COMPACTED_PREFIX + version.tag,
                replacing=to_compact,
            )

    def merge(
        self, df: DataFrame, combine_fn: Callable[[DataFrame], DataFrame], tag: str
    ) -> None:
        """Merge a batch idempotently, writing only the rows that change.

        ``combine_fn`` reduces new and existing rows to one row per key.
        """
        if not self.newest():
            self.upsert(combine_fn(df), tag)
        elif not self.batch(tag):
            df = storage.checkpoint(combine_fn(df))
            existing_df = storage.checkpoint(self.matching(df))
            self.upsert(
                combine_fn(existing_df.unionByName(df))
                .select(*existing_df.columns)
                .exceptAll(existing_df),
                tag,
            )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default.

        Only the deltas are deduplicated with a window; the base data just goes through an anti join.
        """
        schema, partition_dirs = self._contents(self.current())
        selected_dirs = [
            partition_dirs[p]
            for p in (partition_dirs if partitions is None else partitions)
            if p in partition_dirs
        ]
        current_df = self._scan(schema, (base_dir for base_dir, *_ in selected_dirs))
        if delta_dirs := [
            delta_dir for _, *deltas in selected_dirs for delta_dir in deltas
        ]:
            changes_df = self._scan(schema, delta_dirs)
            unchanged_df = self._not_replaced(
                current_df,
                changes_df,
                {delta_dir.rpartition("/")[0] for delta_dir in delta_dirs},
            )
            current_df = unchanged_df.unionByName(
                self._newest(changes_df)
                if max(map(len, selected_dirs)) > 2
                else changes_df
            )
        return current_df.filter(self.keep)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that the rows of ``df`` map to."""
        return self.read(
            [
                partition
                for (partition,) in df.selectExpr(self.part).distinct().collect()
            ]
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``df``, which must have one row per key."""
        key_lookup = Lookup(df.select(*self.keys), self.keys)
        candidates_df = key_lookup.narrow(self.read_near(df))
        return (
            candidates_df
            if key_lookup.is_broadcast
            else key_lookup.attach(candidates_df, "left_semi", keys_repeat=False)
        )

    def written_by(self, *versions: Version) -> DataFrame:
        """Read the rows written by the given versions."""
        schema, _ = self._contents(versions[-1])
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions), recursiveFileLookup=True
        )

    def follow(
        self,
        source: "KeyedTable",
        build_fn: Callable[[DataFrame], DataFrame],
        update_fn: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Derive this table from ``source``: a full load with ``build_fn``, then incremental loads with ``update_fn``.

        Each write is tagged with the source version, so no version is skipped or reprocessed after an interrupted run.
        ``update_fn`` receives the latest row for each changed key. For ``rebalance``, see :meth:`create`.
        """
        if not (latest_version := self.newest()):
            self._write(
                build_fn(source.read()),
                f"upto_{source.current().number}",
                rebalance=rebalance,
            )
            return
        new_versions = source.finished(after=int(latest_version.tag.rpartition("_")[2]))
        if pending := [
            version
            for version in new_versions
            if not version.tag.startswith(_COMPACTED_PREFIX)
        ]:
            changes_df = source.written_by(*pending)
            self.upsert(
                update_fn(
                    source._newest(changes_df) if len(pending) > 1 else changes_df
                ),
                f"upto_{pending[-1].number}",
            )

    def _newest(self, scan_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(desc("_file"))
        with_file_df = scan_df.withColumn("_file", col("_metadata.file_path"))
        return (
            with_file_df.withColumn("_age", row_number().over(latest_first))
            .filter("_age = 1")
            .select(*scan_df.columns)
        )

    def _not_replaced(
        self, df: DataFrame, changes_df: DataFrame, update_dirs: Iterable[str]
    ) -> DataFrame:
        """Return the rows whose key is not in ``changes_df``.

        For large updates, a Bloom filter limits the shuffle to rows that might match.
        """
        unmatched_df = df.limit(0)
        if (
            sum(
                storage.get_size_bytes(self.spark, f"{self.folder}/{update_dir}")
                for update_dir in update_dirs
            )
            > _SMALL_UPDATE_BYTES
        ):
            df, unmatched_df = split_by_bloom_filter(df, changes_df, self.keys)
        return unmatched_df.unionByName(
            df.join(changes_df.select(*self.keys), self.keys, "left_anti")
        )

    def _contents(self, version: Version) -> tuple[str, dict[int, list[str]]]:
        """Read the manifest: the schema and each partition's directories, oldest first, relative to the table root."""
        manifest = storage.read_json(self.spark, f"{version.path}/{_MANIFEST_FILE}")
        return manifest["schema"], {
            int(partition): dirs for partition, dirs in manifest["parts"].items()
        }

    def _scan(self, schema: str, relative_dirs: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{relative_dir}" for relative_dir in relative_dirs)
        )

    def _write(
        self,
        df: DataFrame,
        tag: str | None,
        replacing: Sequence[int] = (),
        rebalance: bool = True,
    ) -> Version:
        previous_dirs = (
            self._contents(latest_version)[1]
            if (latest_version := self.newest())
            else {}
        )
        partition_dirs = {
            partition: dirs
            for partition, dirs in previous_dirs.items()
            if partition not in replacing
        }

        def write_version(path: str) -> None:
            output_df = df.withColumn(_PARTITION_COLUMN, expr(self.part))
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            storage.write_compact_parquet(
                (
                    output_df.hint("rebalance", _PARTITION_COLUMN)
                    if rebalance
                    else output_df
                ),
                path,
                _PARTITION_COLUMN,
            )
            for name in storage.list_names(self.spark, path, f"{_PARTITION_COLUMN}=*"):
                relative_dir = f"{path}/{name}".removeprefix(f"{self.folder}/")
                partition_dirs.setdefault(int(name.partition("=")[2]), []).append(
                    relative_dir
                )
            manifest = {"schema": to_ddl(dict(df.dtypes)), "parts": partition_dirs}
            storage.write_json(self.spark, f"{path}/{_MANIFEST_FILE}", manifest)

        return self.publish(write_version, tag)
