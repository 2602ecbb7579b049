"""Time series keyed and grouped by dimension tables: shipments per supplier, grouped by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.keyed_panel import KEY, build_key_table, with_group_flags
from panelcast.plans.keyed import publish_keyed_panel, run_keyed_forecast
from panelcast.sources.folders import new_run_folder
from panelcast.sources.tables import Source, create_parquet_source


def panel_from_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment counts per supplier name and date. Report shipments with no supplier name."""
    source = create_parquet_source(spark, data_dir)
    folder = new_run_folder(spark, "panel_from_key_table")
    panel = publish_keyed_panel(_daily_shipments(source), _suppliers(source), folder)
    return panel.select(KEY, "date_t", "key_group", "group_flags", "is_filler", "cnt")


def forecast_from_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily shipments per supplier name for the next four weeks."""
    source = create_parquet_source(spark, data_dir)
    folder = new_run_folder(spark, "forecast_from_key_table")
    calendar = source("work_calendar")
    return run_keyed_forecast(
        _daily_shipments(source), _suppliers(source), calendar, folder
    )


def _suppliers(source: Source) -> DataFrame:
    suppliers_with_region = (
        source("supplier")
        .join(source("nation"), F.expr("s_nationkey = n_nationkey"), "left")
        .join(source("region"), F.expr("n_regionkey = r_regionkey"), "left")
    )
    keys = build_key_table(suppliers_with_region, "s_name", "r_name", order="s_suppkey")
    return with_group_flags(keys, source("region"), "r_name", order="r_regionkey")


def _daily_shipments(source: Source) -> DataFrame:
    # Pre-aggregate by supplier and date so that a high-volume supplier does not skew the join.
    return (
        source("lineitem")
        .where(F.col("l_shipdate").isNotNull())
        .groupBy(
            F.col("l_suppkey").alias("s_suppkey"),
            F.to_date("l_shipdate").alias("date_t"),
        )
        .agg(F.count("*").alias("cnt"))
        .join(source("supplier"), "s_suppkey", "left")
        .select(F.col("s_name").alias(KEY), "s_suppkey", "date_t", "cnt")
    )
