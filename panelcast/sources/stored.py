"""Versioned Parquet tables with atomic commits.

Data is written to a new directory, then committed by a small manifest that references it. A job
that fails before the commit leaves orphaned files that are invisible to readers.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.domain import OFFICE
from panelcast.session import small_table
from panelcast.sources.folders import Records, subfolder_sizes

BUCKETS_SETTING = "spark.panelcast.buckets"
DEFAULT_BUCKETS = 8

_MAX_PUSHDOWN_RANGES = 32
# Broadcast up to this many office IDs to avoid shuffling the stored rows.
_MAX_BROADCAST_OFFICES = 1_000_000

# Maps each bucket to its parts as (directory, size in bytes), oldest first.
Parts = Mapping[str, list[tuple[str, int]]]


class StoredTable:
    """A single-writer table, bucketed by office, that supports appends and upserts.

    Hash bucketing keeps the cost of a change proportional to the data it affects. A write adds
    only its own rows, as one new part per affected bucket, and a read filtered by office prunes
    the other buckets. Readers take each key's row from the latest part (merge-on-read). When a
    bucket exceeds ``max_parts``, its newest parts are compacted. An older part is included only
    once the newer ones total at least half its size.

    Parts are sorted by office, so within a bucket the scan skips Parquet pages outside the
    requested office range.

    The bucket count is read from ``spark.panelcast.buckets`` and fixed on the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        max_parts: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.max_parts = max_parts
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self._versions = Records(spark, f"{folder}/_versions")

    def read(self, offices: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the offices in ``offices``.

        Later writes do not affect the returned DataFrame.
        """
        manifest = self._state()
        df, needs_dedup = self._select(manifest, offices)
        return self._newest(df) if needs_dedup else df.select(*self.columns)

    def read_all_versions(self, offices: DataFrame | None = None) -> DataFrame:
        """Read without the deduplication shuffle. Superseded rows remain until compaction."""
        return self._select(self._state(), offices)[0].select(*self.columns)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows whose keys are new. Skip the write if ``batch`` was already committed."""
        manifest = self._state()
        if batch is not None:
            if batch <= manifest["last_batch"]:
                return
            manifest["last_batch"] = batch
        self._add(df, manifest)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        if not self.key:
            raise ValueError("Only a table with a key can be upserted")
        self._add(df, self._state() | {"upserted": True})

    def _add(self, df: DataFrame, manifest: dict) -> None:
        manifest = self._publish(manifest, df, replaced={})
        to_compact = {
            bucket: select_parts_to_compact(parts)
            for bucket, parts in manifest["parts"].items()
            if len(parts) > self.max_parts
        }
        if to_compact:
            merged_df = self._scan(to_compact)
            self._publish(
                manifest,
                self._newest(merged_df) if manifest["upserted"] else merged_df,
                to_compact,
            )

    def _publish(self, manifest: dict, df: DataFrame, replaced: Parts) -> dict:
        """Write and commit ``df`` as new parts. Replaced parts stay on disk for active readers."""
        version = manifest["version"] + 1
        attempt_dir = f"version={version}/attempt={uuid4().hex}"
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._fields)
        )
        bucketed_df = self._by_bucket(typed_df, manifest).sortWithinPartitions(
            "bucket", *OFFICE
        )
        bucketed_df.write.parquet(f"{self.folder}/{attempt_dir}", partitionBy="bucket")

        parts = {
            bucket: [
                part for part in bucket_parts if part not in replaced.get(bucket, [])
            ]
            for bucket, bucket_parts in manifest["parts"].items()
        }
        for name, size in subfolder_sizes(
            self.spark, f"{self.folder}/{attempt_dir}"
        ).items():
            parts.setdefault(name.removeprefix("bucket="), []).append(
                (attempt_dir, size)
            )
        manifest = manifest | {"version": version, "parts": parts}
        self._versions.put(version, manifest)
        return manifest

    def _by_bucket(self, df: DataFrame, manifest: dict) -> DataFrame:
        """Add ``bucket`` and repartition by it, so tasks do not each write a file per bucket.

        Rebalancing requires adaptive query execution, which is disabled in stateful micro-batches.
        In that case, each bucket is split into enough partitions to use all of the cluster's cores.
        """
        df, spark = df.withColumn("bucket", _bucket(manifest)), df.sparkSession
        if spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", "bucket")
        num_splits = ceil(spark.sparkContext.defaultParallelism / manifest["buckets"])
        partition_id = F.col("bucket") * num_splits + F.pmod(
            F.hash(*self.key or self.columns), F.lit(num_splits)
        )
        return df.repartitionById(
            manifest["buckets"] * num_splits, partition_id.cast("int")
        )

    def _state(self) -> dict:
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        empty_manifest = {
            "version": 0,
            "buckets": num_buckets,
            "parts": {},
            "upserted": False,
            "last_batch": -1,
        }
        return self._versions.get(self._versions.last_number()) or empty_manifest

    def _select(
        self, manifest: dict, offices: DataFrame | None
    ) -> tuple[DataFrame, bool]:
        """Return all stored rows for ``offices`` and whether they may contain duplicate keys."""
        parts = manifest["parts"]
        if offices is None or not parts:
            df = self._scan(parts)
        else:
            offices = offices.select(OFFICE).dropna()
            agg_exprs = (
                F.min(*OFFICE),
                F.max(*OFFICE),
                F.approx_count_distinct(*OFFICE, 0.2),
            )
            bucket_stats = (
                offices.groupBy(_bucket(manifest)).agg(*agg_exprs).coalesce(1).collect()
            )
            bucket_ranges = {
                str(bucket): (min_id, max_id)
                for bucket, min_id, max_id, _ in bucket_stats
            }
            parts = {
                bucket: bucket_parts
                for bucket, bucket_parts in parts.items()
                if bucket in bucket_ranges
            }
            df = self._scan(parts).where(
                _office_range_predicate(sorted(bucket_ranges.values()))
            )
            offices = offices.distinct()
            can_broadcast = sum(s[-1] for s in bucket_stats) <= _MAX_BROADCAST_OFFICES
            df = df.join(
                F.broadcast(offices) if can_broadcast else offices, OFFICE, "left_semi"
            )
        return df, manifest["upserted"] and any(
            len(bucket_parts) > 1 for bucket_parts in parts.values()
        )

    def _scan(self, parts: Parts) -> DataFrame:
        paths = [
            f"{self.folder}/{folder}/bucket={bucket}"
            for bucket in parts
            for folder, _ in parts[bucket]
        ]
        if not paths:
            return small_table(self.spark, [], self.schema)
        schema = f"{self.schema}, version bigint, attempt string, bucket int"
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(c, "version").alias(c) for c in self.columns if c not in self.key
        )
        return df.groupBy(self.key).agg(*latest_values).select(*self.columns)


def _bucket(manifest: dict) -> Column:
    return F.pmod(
        F.xxhash64(F.col("office_id").cast("bigint")), F.lit(manifest["buckets"])
    )


def _office_range_predicate(id_ranges: list[tuple[int, int]]) -> Column:
    """Build a bounded-size pushdown predicate that covers all of the sorted office ID ranges."""
    chunk_size = ceil(len(id_ranges) / _MAX_PUSHDOWN_RANGES) or 1
    chunks = (
        id_ranges[start : start + chunk_size]
        for start in range(0, len(id_ranges), chunk_size)
    )
    predicates = (
        F.col("office_id").between(chunk[0][0], max(max_id for _, max_id in chunk))
        for chunk in chunks
    )
    return reduce(or_, predicates, F.lit(False))


def select_parts_to_compact(parts: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Select the newest (name, size) parts for compaction.

    Takes the last two, then adds each preceding part while it is at most twice the selected total.
    """
    start = len(parts) - 2
    while start and parts[start - 1][1] <= 2 * sum(size for _, size in parts[start:]):
        start -= 1
    return parts[start:]
