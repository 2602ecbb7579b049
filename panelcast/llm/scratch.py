"""Helpers to materialize intermediate results on shared storage and aggregate for skewed joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.folders import new_run_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each session to its active scratch writer count and original shuffle cleanup setting.
_writers: dict[SparkSession, tuple[int, str]] = {}
_writers_lock = Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table that survives executor loss, and read it back.

    The upstream shuffle files are never read again and can be as large as the corpus, so Spark is
    configured to delete them immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "scratch")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def summary(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by ``keys`` for joining back to a DataFrame whose join keys may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. Grouping by an extra
    column prevents the join from reusing the aggregation's partitioning.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("key_hash"))
        .agg(*aggregates)
        .drop("key_hash")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so the last thread to exit restores the original value.
    """
    with _writers_lock:
        ref_count, original = _writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _writers[spark] = ref_count + 1, original
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            ref_count, original = _writers.pop(spark)
            if ref_count > 1:
                _writers[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original)
