"""Streaming file sources. A feed is a directory that receives an input table's Parquet files."""

from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.session import run_concurrently
from panelcast.sources.tables import SCHEMAS, Source

# The column that defines each table's arrival order when replaying an archive.
ARRIVAL_ORDER_COLUMNS = {
    "registrations": "received_at",
    "released_counts": "released_at",
    "inbox_files": "arrived_at",
    "forecast_requests": "request_id",
    "horizon_keys": "date_no",
}


class StreamingJob(Protocol):
    """A streaming job that stores its checkpoint and output in ``folder``."""

    folder: str

    def job(self, source: Source) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""


def create_stream_source(
    spark: SparkSession, folder: str, max_batch_bytes: int = 64 * 2**30
) -> Source:
    """Create a source that streams ``folder/<table name>`` with the table's declared schema."""

    def read_feed(name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(f"{folder}/{name}")

    return read_feed


def process_available_data(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    archives: Mapping[str, DataFrame],
    folder: str,
    stream: StreamingJob,
    num_batches: int = 3,
) -> None:
    """Backfill a job by writing entire archived tables to the feeds in ``folder`` in batches.

    After each batch, the query is rebuilt, catches up from its checkpoint and stops.
    """
    spark = next(iter(archives.values())).sparkSession
    batches_by_table = {
        name: _split_by_range(df, ARRIVAL_ORDER_COLUMNS[name], num_batches)
        for name, df in archives.items()
    }
    for batch_index in range(num_batches):
        writes = [
            partial(
                batches[batch_index].write.parquet, f"{folder}/{name}", mode="append"
            )
            for name, batches in batches_by_table.items()
        ]
        run_concurrently(spark, writes)
        process_available_data(stream.job(create_stream_source(spark, folder)))


def _split_by_range(df: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into contiguous ranges of roughly equal size. ``order_col`` must be non-null."""
    fractions = [i / num_splits for i in range(1, num_splits + 1)]
    quantiles = df.select(
        F.percentile_approx(order_col, fractions, 100).cast("array<string>")
    ).first()[0]
    if quantiles is None:
        return [df] * num_splits
    above_quantile = [
        F.col(order_col) > F.lit(q).cast(df.schema[order_col].dataType)
        for q in quantiles[:-1]
    ]
    bounds = [F.lit(True), *above_quantile, F.lit(False)]
    return [
        df.where(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(bounds)
    ]
