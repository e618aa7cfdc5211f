"""Log-structured Parquet tables for incremental writes and key lookups without full scans."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from wattlake.operators.frames import greatest_per_key, literal_frame, union_all
from wattlake.operators.joins import join_null_safe
from wattlake.operators.skew import estimate_sort_partitions
from wattlake.sources import storage

COMMIT_MARKER_PREFIX = "_written-"
BUCKET, DELETED = "_bucket", "_deleted"
NUM_BUCKETS = 4096


class Commit(NamedTuple):
    """A table version and its position (`place`) in series 0 or 1. Position 0 is the snapshot."""

    version: int
    series: int
    place: int

    @property
    def span(self) -> int:
        """The number of recent deltas compacted into this commit: the lowest set bit of `place`."""
        return self.place & -self.place

    @property
    def folder(self) -> str:
        return f"{self.series}-{self.place & 3 * self.span}"


@dataclass(frozen=True)
class LogStructuredTable:
    """A table stored as a snapshot plus deltas, each in a folder sorted by a hash of the keys.

    Every second commit compacts the previous delta into its own, every fourth the previous three,
    and so on. The snapshot is rewritten only after `max_changes` deltas. A folder becomes visible
    once its commit marker is written, and is reused only well after it is superseded. An
    interrupted write therefore leaves the table unchanged, and a stream can write indefinitely
    to a bounded number of folders.

    `cluster_by` is a SQL expression over the keys to hash instead of the keys themselves.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 255
    cluster_by: str | None = None

    def version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return self._last_write().version

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those whose key is in `only`, skipping other buckets' Parquet pages."""
        commit_dfs = [self._read(commit) for commit in self._live_writes()]
        if not commit_dfs:
            return literal_frame(self.spark, [], self.schema)
        if only is None:
            return self._current(commit_dfs).drop(BUCKET, DELETED)
        buckets = [row[0] for row in only.select(self._bucket()).distinct().collect()]
        in_buckets = expr(f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")
        pruned_df = self._current([df.filter(in_buckets) for df in commit_dfs]).drop(
            BUCKET, DELETED
        )
        return join_null_safe(
            pruned_df, only.select(*self.keys), self.keys, "left_semi"
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows. An already committed `version` is skipped, so replays are idempotent."""
        active_commits = self._live_writes()
        last_commit = self._last_write()
        version = last_commit.version + 1 if version is None else version
        if version <= last_commit.version:
            return
        if active_commits and last_commit.place < self.max_changes:
            commit = Commit(version, last_commit.series, last_commit.place + 1)
            delta_dfs = [
                self._read(prior)
                for prior in active_commits
                if prior.place > commit.place - commit.span
            ]
            self._write(self._combined([*delta_dfs, self._stored_form(df)]), commit)
        else:
            snapshot_df = self._current(
                [*map(self._read, active_commits), self._stored_form(df)]
            )
            self._write(snapshot_df, Commit(version, 1 - last_commit.series, 0))

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table by committing `df` as a new snapshot."""
        last_commit = self._last_write()
        self._write(
            self._stored_form(df),
            Commit(last_commit.version + 1, 1 - last_commit.series, 0),
        )

    def _combined(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        """Compact consecutive deltas into one."""
        return union_all(delta_dfs)

    def _current(self, commit_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge a snapshot and its subsequent deltas into the current table state."""
        return union_all(commit_dfs)

    def _distributed(self, df: DataFrame) -> DataFrame:
        """Range-partition by bucket, with a bounded number of rows per task.

        A hot key's rows compress too well to be split by byte size. Its bucket is split by
        source partition ID instead, which separates even identical rows.
        """
        num_partitions = estimate_sort_partitions(df.count())
        if num_partitions <= 1:
            return df.hint("rebalance", BUCKET)
        salted_df = df.withColumn("_source", spark_partition_id())
        return salted_df.repartitionByRange(num_partitions, BUCKET, "_source").drop(
            "_source"
        )

    def _bucket(self) -> Column:
        hash_columns = [expr(self.cluster_by)] if self.cluster_by else self.keys
        return pmod(F.hash(*hash_columns), lit(NUM_BUCKETS))

    def _stored_form(self, df: DataFrame) -> DataFrame:
        flagged_df = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        return flagged_df.withColumn(BUCKET, self._bucket())

    def _read(self, commit: Commit) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {DELETED} boolean, {BUCKET} int"
        )
        return reader.parquet(f"{self.path}/{commit.folder}")

    def _write(self, df: DataFrame, commit: Commit) -> None:
        folder = f"{self.path}/{commit.folder}"
        clustered_df = self._distributed(df).sortWithinPartitions(BUCKET)
        clustered_df.write.parquet(folder, mode="overwrite")
        storage.write_text(
            self.spark, f"{folder}/{COMMIT_MARKER_PREFIX}{'-'.join(map(str, commit))}"
        )

    def _last_write(self) -> Commit:
        return max(self._live_writes(), default=Commit(-1, 1, 0))

    def _live_writes(self) -> list[Commit]:
        """Return the latest snapshot and the deltas not superseded by compaction, oldest first."""
        active_commits = []
        for commit in sorted(
            Commit(*map(int, name.removeprefix(COMMIT_MARKER_PREFIX).split("-")))
            for folder in storage.list_child_names(self.spark, self.path)
            for name in storage.list_child_names(self.spark, f"{self.path}/{folder}")
            if name.startswith(COMMIT_MARKER_PREFIX)
        ):
            retained_commits = [
                prior
                for prior in active_commits
                if prior.place <= commit.place - commit.span
            ]
            active_commits = [*retained_commits, commit] if commit.place else [commit]
        return active_commits


class KeyedTable(LogStructuredTable):
    """A log-structured table with one row per key. Key comparison is null-safe."""

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, which must have unique keys, and remove the keys in `deleted`."""
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, lit(True).alias(DELETED))
            df = union_all([df.withColumn(DELETED, lit(False)), tombstones_df])
        self.append(df, version)

    def _distributed(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket. Unique keys rule out key skew, so no row count is needed."""
        return df.hint("rebalance", BUCKET)

    def _combined(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        sequenced_df = union_all(
            df.withColumn("_write", lit(i)) for i, df in enumerate(delta_dfs)
        )
        return greatest_per_key(sequenced_df, self.keys, ["_write"]).drop("_write")

    def _current(self, commit_dfs: Sequence[DataFrame]) -> DataFrame:
        snapshot_df, *delta_dfs = commit_dfs
        if delta_dfs:
            changed_keys_df = union_all(delta_dfs).select(*self.keys)
            unchanged_df = join_null_safe(
                snapshot_df, changed_keys_df, self.keys, "left_anti"
            )
            snapshot_df = unchanged_df.unionByName(self._combined(delta_dfs))
        return snapshot_df.filter(~col(DELETED))
