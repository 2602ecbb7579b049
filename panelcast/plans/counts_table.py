"""Persisted count tables and the incremental merges that update them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.domain import COUNT_KEY, DAY_KEY, OFFICE
from panelcast.functions.brands import get_brand_element
from panelcast.operators.days import (
    brand_rows,
    aggregate_reports_by_day,
    latest_report_ids,
)
from panelcast.operators.labels import find_new_labels
from panelcast.sources.folders import materialize
from panelcast.sources.stored import StoredTable

_COUNT_COLUMNS = "office_id bigint, date_no int, brand int, day_of_week int, cnt bigint"


def counts_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the table of current counts, each with its source ``report_id``."""
    return StoredTable(
        spark, table_dir, f"{_COUNT_COLUMNS}, report_id bigint", COUNT_KEY
    )


def history_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the table of training counts, each with its ``origin`` (history or released)."""
    return StoredTable(spark, table_dir, f"{_COUNT_COLUMNS}, origin string", COUNT_KEY)


def merge_reports(table: StoredTable, reports: DataFrame) -> DataFrame:
    """Upsert a batch of raw reports into a counts table, keeping the latest report per key.

    Returns the number of keys ``inserted`` and ``updated`` and the net change in total count
    (``added_cnt``) for each office in the batch. The merge is idempotent.
    """
    # Only newer reports are written, so the stored row versions can be read as a report log.
    stored = aggregate_reports_by_day(
        table.read_all_versions(offices=reports), latest_report_ids()
    ).selectExpr(
        *DAY_KEY, "brand_reports AS stored_ids", "brand_counts AS stored_counts"
    )
    days = materialize(
        aggregate_reports_by_day(reports, latest_report_ids()).join(
            stored, DAY_KEY, "left"
        )
    )
    candidates = brand_rows(days).withColumn(
        "stored_cnt", get_brand_element("stored_counts")
    )
    is_insert = F.col("stored_cnt").isNull()
    is_update = F.col("report_id") > get_brand_element("stored_ids")
    table.upsert(candidates.where(is_insert | is_update))
    count_delta = F.when(
        is_insert | is_update, F.expr("cnt - coalesce(stored_cnt, 0)")
    ).otherwise(0)
    return candidates.groupBy(OFFICE).agg(
        F.count_if(is_insert).alias("inserted"),
        F.count_if(is_update).alias("updated"),
        F.sum(count_delta).alias("added_cnt"),
    )


def with_running_totals(merge_stats: DataFrame) -> DataFrame:
    """Add each office's cumulative ``rows_after`` and ``total_after`` as of each ``batch``."""
    running_window = Window.partitionBy(OFFICE).orderBy("batch")
    totals = {
        "rows_after": F.sum("inserted").over(running_window),
        "total_after": F.sum("added_cnt").over(running_window),
    }
    return merge_stats.withColumns(totals).drop("added_cnt")


def merge_labelled(table: StoredTable, labels: DataFrame) -> None:
    """Insert labelled rows whose keys are not yet in the history table. The merge is idempotent."""
    labels = materialize(labels)
    table.append(find_new_labels(labels, table.read(offices=labels)))
