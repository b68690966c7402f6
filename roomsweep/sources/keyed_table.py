"""Merge-on-read upserts on plain Parquet, for incrementally updated tables.

Each batch writes only its own rows to a new directory, and readers select the latest row for each key.
Files are never modified in place, so a job can safely fail at any point without affecting readers.

Within a directory, rows are hashed into *buckets* by the first key column, the *site*, and sorted by key. A
batch reads only the buckets containing its sites, and skips other sites in them using Parquet statistics.

The data a commit adds to a bucket is a sorted *run*. Compaction is size-tiered: an older run is rewritten only once
the newer runs total at least half its size. Write volume therefore scales with batch size rather than table size,
and the number of runs per bucket grows logarithmically with bucket size. A hot site that outgrows its bucket is
*spread* across all buckets by hashing the full key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import zip_longest
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, row_number, when, xxhash64
from pyspark.sql.types import StructType

from roomsweep.functions.literals import is_one_of
from roomsweep.operators.skew import get_group_limit, lookup_join
from roomsweep.sources.markers import MarkerStore
from roomsweep.sources.pruning import MAX_LISTED_SITES, collect_min_literal

NUM_BUCKETS_CONF = "spark.roomsweep.tableBuckets"
DEFAULT_BUCKETS = 8

_MERGE = "merge"
_WRITTEN_MARKER = "_written"


class KeyedTable:
    """A single-writer table with one row per ``key``. Key columns must be non-null.

    The bucket count is fixed by ``spark.roomsweep.tableBuckets`` on the first write. Runs are compacted
    every ``merge_every`` batches. Bucket directories not listed by ``live_folders`` can be expired.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], merge_every: int = 16
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._merge_every = merge_every
        self._commits = MarkerStore(spark, f"{path}/_commits")
        self._labels: list[str] = []
        self._runs: dict[int, list[int]] = defaultdict(list)
        self._spread_sites: list[int] = []
        self._sizes: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._refresh())

    def has(self, batch_id: int) -> bool:
        """Return whether the micro-batch with this ID has been committed."""
        return f"batch-{batch_id}" in self._refresh()

    def live_folders(self) -> list[str]:
        """Return the bucket directories referenced by the current snapshot."""
        self._refresh()
        return [
            self._run_folder(bucket, run)
            for bucket, runs in self._runs.items()
            for run in runs
        ]

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``removed`` that are not in ``df``.

        Streaming callers pass ``batch_id`` so that ``has`` can identify committed batches after a restart.
        """
        changes = df.withColumn("_removed", lit(False))
        if not self.exists():
            self._create(changes.schema)
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(
                tombstones.join(df, self.key, "anti"), allowMissingColumns=True
            )
        self._commit("upsert" if batch_id is None else f"batch-{batch_id}", changes)

        if (
            len(self._labels) - self._labels.count(_MERGE) - 1
        ) % self._merge_every == 0:
            latest_commit = len(self._labels) - 1
            self._merge({bucket: self._runs_to_merge(bucket) for bucket in self._runs})
            self._spread_hot_sites(
                [
                    bucket
                    for bucket, runs in self._runs.items()
                    if runs and runs[0] >= latest_commit
                ]
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches.

        If ``near`` is given, rows whose first key value is not in it may be pruned. It should be cheap to evaluate.
        """
        self._require()
        return self._read(near, self._bucket(self._spread_sites, if_spread=lit(None)))

    def read_keys(self, near: DataFrame) -> DataFrame:
        """Like ``read``, but may prune rows whose full key is not in ``near``, reducing the scan for spread sites."""
        self._require()
        return self._read(
            near, self._bucket(self._spread_sites, _hash_columns(self.key))
        )

    def read_matching(self, lookup_df: DataFrame, since: str) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on all of its columns. ``lookup_df`` should be cheap to evaluate.

        ``since`` names a key column in ``lookup_df`` that increases over time. Its minimum value is
        pushed down to the scan so that a batch skips older history.
        """
        recent_df = self.read(near=lookup_df).filter(
            col(since) >= collect_min_literal(lookup_df, since)
        )
        return lookup_join(recent_df, lookup_df.distinct(), lookup_df.columns, "semi")

    def _read(self, near: DataFrame | None, bucket_expr: Column) -> DataFrame:
        """Read the buckets needed for ``near``, or all buckets if ``bucket_expr`` is null for any of its rows."""
        buckets, predicate = {None}, ~col("_removed")
        if near is not None:
            scan_targets = (
                near.select(bucket_expr, self.key[0])
                .distinct()
                .limit(MAX_LISTED_SITES + 1)
                .toArrow()
            )
            if len(scan_targets) <= MAX_LISTED_SITES:
                predicate &= is_one_of(
                    self.key[0], scan_targets[1].unique().to_pylist()
                )
            else:
                scan_targets = near.select(bucket_expr).distinct().toArrow()
            buckets = set(scan_targets[0].to_pylist())
        runs_by_bucket = (
            self._runs
            if None in buckets
            else {bucket: self._runs[bucket] for bucket in buckets}
        )
        return self._versions(runs_by_bucket).filter(predicate).drop("_removed")

    def _versions(self, runs_by_bucket: Mapping[int, Sequence[int]]) -> DataFrame:
        """Return the latest row for each key in the given runs, including tombstones."""
        folders = (
            [self._run_folder(bucket, run) for run in runs]
            for bucket, runs in runs_by_bucket.items()
        )
        base_df, *deltas = [
            self._scan(filter(None, layer)) for layer in zip_longest(*folders)
        ] or [self._scan([])]
        if not deltas:
            return base_df
        if len(deltas) > 1 and self._are_mostly_changes(runs_by_bucket):
            # The anti-join below rescans the deltas, which only pays off if it avoids shuffling a larger base run.
            return self._newest([base_df, *deltas], from_oldest=True)
        unchanged_df = base_df.join(reduce(DataFrame.union, deltas), self.key, "anti")
        return unchanged_df.select(*base_df.columns).union(self._newest(deltas))

    def _are_mostly_changes(self, runs_by_bucket: Mapping[int, Sequence[int]]) -> bool:
        sizes = [
            [self._size(bucket, run) for run in runs]
            for bucket, runs in runs_by_bucket.items()
            if runs
        ]
        return sum(run_sizes[0] for run_sizes in sizes) <= sum(
            sum(run_sizes[1:]) for run_sizes in sizes
        )

    def _newest(
        self, batches: Sequence[DataFrame], from_oldest: bool = False
    ) -> DataFrame:
        """Keep the latest row per key. With ``from_oldest``, the first batch (the base) loses only superseded rows."""
        if len(batches) == 1:
            return batches[0]
        versioned_dfs = (df.withColumn("_age", lit(-i)) for i, df in enumerate(batches))
        window = Window.partitionBy(*self.key).orderBy("_age")
        rank = row_number().over(window)
        if from_oldest:
            # Match anti-join semantics: keep base rows with null keys and all duplicates of unchanged keys.
            has_null_key = reduce(or_, map(isnull, self.key))
            rank = (
                when(col("_age") < 0, rank)
                .when(has_null_key, 1)
                .otherwise(F.rank().over(window))
            )
        ranked_df = reduce(DataFrame.union, versioned_dfs).withColumn("_age", rank)
        return ranked_df.filter(col("_age") == 1).drop("_age")

    def _runs_to_merge(self, bucket: int) -> list[int]:
        """Select runs to compact, starting at the oldest that is at most twice the total size of all newer runs."""
        runs = self._runs[bucket]
        sizes = [self._size(bucket, run) for run in runs] if len(runs) > 1 else []
        return next(
            (
                runs[i:]
                for i, size in enumerate(sizes)
                if size <= 2 * sum(sizes[i + 1 :])
            ),
            [],
        )

    def _merge(
        self, runs_by_bucket: Mapping[int, Sequence[int]], hot_sites: Sequence[int] = ()
    ) -> None:
        """Compact the given newest runs of each bucket into one. Drop tombstones from fully compacted buckets."""
        runs_by_bucket = {
            bucket: runs for bucket, runs in runs_by_bucket.items() if runs
        }
        if runs_by_bucket:
            full_merges = {
                bucket: runs
                for bucket, runs in runs_by_bucket.items()
                if runs == self._runs[bucket]
            }
            partial_merges = {
                bucket: runs
                for bucket, runs in runs_by_bucket.items()
                if bucket not in full_merges
            }
            df = (
                self._versions(full_merges)
                .filter(~col("_removed"))
                .union(self._versions(partial_merges))
            )
            self._commit(
                _MERGE,
                df,
                [
                    f"_replaces={bucket},{runs[0]}"
                    for bucket, runs in runs_by_bucket.items()
                ],
                hot_sites,
            )

    def _spread_hot_sites(self, buckets: Collection[int]) -> None:
        """Spread sites that exceed the group limit and hold most of a bucket's rows. Each bucket must have one run."""
        limit = get_group_limit(self.spark)
        large_runs = {
            bucket: self._runs[bucket]
            for bucket in buckets
            if self._size(bucket, *self._runs[bucket]) > limit
        }
        if large_runs:
            group_cols = self._bucket(
                self._spread_sites, _hash_columns(self.key)
            ), _hash_columns(self.key[:1])
            counts = (
                self._versions(large_runs)
                .groupBy(*group_cols)
                .count()
                .toDF("bucket", "site", "own")
            )
            counts = counts.withColumn(
                "total", F.sum("own").over(Window.partitionBy("bucket"))
            )
            hot_df = counts.filter(f"own > {limit} AND 2 * own > total").filter(
                ~is_one_of("site", self._spread_sites)
            )
            hot_sites = hot_df.toArrow().to_pydict()
            self._merge(
                {bucket: large_runs[bucket] for bucket in hot_sites["bucket"]},
                hot_sites["site"],
            )

    def _create(self, schema: StructType) -> None:
        """Persist the schema and bucket count in an empty Parquet table."""
        num_buckets = int(self.spark.conf.get(NUM_BUCKETS_CONF, str(DEFAULT_BUCKETS)))
        empty_df = (
            self.spark.read.schema(schema)
            .parquet()
            .withMetadata("_removed", {"buckets": num_buckets})
        )
        empty_df.write.mode("overwrite").parquet(f"{self.path}/_layout")
        self._schema = empty_df.schema

    def _commit(
        self,
        label: str,
        df: DataFrame,
        markers: Sequence[str] = (),
        hot_sites: Sequence[int] = (),
    ) -> None:
        commit_id = len(self._labels)
        bucketed_df = df.withColumn(
            "bucket",
            self._bucket([*self._spread_sites, *hot_sites], _hash_columns(self.key)),
        )
        if self._bucket_count > DEFAULT_BUCKETS or label == _MERGE:
            # Rebalance to avoid too many small files, since each task writes one file per bucket it has rows for.
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        writer = bucketed_df.sortWithinPartitions(
            "bucket", *self.key
        ).write.partitionBy("bucket")
        # Overwrite any files left by an attempt that failed before writing its commit marker.
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(commit_id)
        )
        marker_store = MarkerStore(self.spark, self._folder(commit_id))
        for marker in (
            *markers,
            *(f"_spreads={site}" for site in hot_sites),
            _WRITTEN_MARKER,
        ):
            marker_store.add(marker)
        self._commits.add(f"{commit_id:010d}-{label}")
        self._take_in(label)

    def _take_in(self, label: str) -> None:
        """Load the next commit's replaced runs, added runs and spread sites from its directory listing."""
        commit_id = len(self._labels)
        entries = defaultdict(list)
        for name, _, value in (
            entry.partition("=")
            for entry in MarkerStore(self.spark, self._folder(commit_id)).names()
        ):
            entries[name].append(value)
        for bucket, first_replaced in (
            map(int, value.split(",")) for value in entries["_replaces"]
        ):
            self._runs[bucket] = [
                run for run in self._runs[bucket] if run < first_replaced
            ]
        for bucket in map(int, entries["bucket"]):
            self._runs[bucket] = [*self._runs[bucket], commit_id]
        self._spread_sites += map(int, entries["_spreads"])
        self._labels.append(label)

    def _refresh(self) -> list[str]:
        """Return all commit labels. Reload cached labels only if another writer wrote the next commit directory."""
        if not self._labels or MarkerStore(
            self.spark, self._folder(len(self._labels))
        ).has(_WRITTEN_MARKER):
            for name in self._commits.names()[len(self._labels) :]:
                self._take_in(name.partition("-")[2])
        return self._labels

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(f"{self.path}/_layout").schema

    @property
    def _bucket_count(self) -> int:
        return self._schema["_removed"].metadata["buckets"]

    def _bucket(self, spread_sites: Sequence[int], if_spread: Column) -> Column:
        site_hash = _hash_columns(self.key[:1])
        return pmod(
            when(site_hash.isin(*spread_sites), if_spread).otherwise(site_hash),
            self._bucket_count,
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _size(self, bucket: int, run: int) -> int:
        folder = self._run_folder(bucket, run)
        if folder not in self._sizes:
            self._sizes[folder] = MarkerStore(self.spark, folder).total_bytes()
        return self._sizes[folder]

    def _run_folder(self, bucket: int, run: int) -> str:
        return f"{self._folder(run)}/bucket={bucket}"

    def _folder(self, commit_id: int) -> str:
        return f"{self.path}/{commit_id:010d}"


def _hash_columns(col_names: Sequence[str]) -> Column:
    """Hash the columns as strings, so that a batch with narrower types than the table yields the same hashes."""
    return xxhash64(*(col(name).cast("string") for name in col_names))
