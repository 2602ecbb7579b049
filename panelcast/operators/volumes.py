"""Prepare monthly vehicle sales for each office's district as a forecast input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import LAST_HORIZON_MONTH, OFFICE
from panelcast.functions.dates import month_number
from panelcast.functions.numbers import finite

_MONTH_KEY = ["office_id", "year", "month"]


def clean_volumes(volumes: DataFrame) -> DataFrame:
    """Return distinct rows with a finite quantity and a valid month in 2000-2099.

    With one quantity per month, this yields at most 1,200 rows per office.
    """
    columns = ["office_id", "sale_year", "sale_month", "sale_quantity"]
    return volumes.where(_rejection_reason().isNull()).select(columns).distinct()


def unusable_volumes(volumes: DataFrame) -> DataFrame:
    """Return the rows rejected by ``clean_volumes``, with the rejection ``reason``."""
    return volumes.withColumn("reason", _rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def extend_volumes(
    volumes: DataFrame, end_month: tuple[int, int] = LAST_HORIZON_MONTH, last_n: int = 3
) -> DataFrame:
    """Extend each series through ``end_month`` using the mean of its last ``last_n`` values.

    ``end_month`` is a (year, month) pair. Added months are flagged as ``imputed``. Gaps within a
    series are not filled.
    """
    month_window = Window.partitionBy(OFFICE).orderBy("known")
    is_last = F.lead("known").over(month_window).isNull()
    series = (
        clean_volumes(volumes)
        .withColumn("known", month_number(F.col("sale_year"), F.col("sale_month")))
        .withColumns(
            {
                "recent": F.avg("sale_quantity").over(
                    month_window.rowsBetween(1 - last_n, 0)
                ),
                "until": F.greatest("known", F.when(is_last, month_number(*end_month))),
            }
        )
    )
    is_imputed = F.col("number") > F.col("known")
    return series.withColumn("number", F.explode(F.sequence("known", "until"))).select(
        "office_id",
        F.floor(F.col("number") / 12).cast("int").alias("sale_year"),
        (F.col("number") % 12 + 1).alias("sale_month"),
        F.when(is_imputed, F.col("recent"))
        .otherwise(F.col("sale_quantity"))
        .alias("sale_quantity"),
        is_imputed.alias("imputed"),
    )


def with_volumes(df: DataFrame, volumes: DataFrame, how: str = "inner") -> DataFrame:
    """Look up each row's ``sale_quantity`` by office, year and month.

    Unmatched rows are dropped by default; ``how="left"`` keeps them. Volumes are collected into one
    map per office before the join, so input already partitioned by office is not reshuffled.
    """
    month_index = month_number(F.col("year"), F.col("month"))
    sales_by_office = (
        _select_monthly_volumes(volumes)
        .groupBy(*OFFICE, month_index.alias("number"))
        .agg(F.collect_list(F.struct("sale_quantity")).alias("sales"))
        .dropna()
        .groupBy(OFFICE)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("number", "sales"))).alias(
                "month_sales"
            )
        )
    )
    inline_fn = {"inner": F.inline, "left": F.inline_outer}[how]
    columns = dict.fromkeys([*_MONTH_KEY, *df.columns])
    matched_sales = F.try_element_at("month_sales", month_index)
    return df.join(sales_by_office, OFFICE, how).select(
        *columns, inline_fn(matched_sales)
    )


def monthly_totals_with_volumes(days: DataFrame, volumes: DataFrame) -> DataFrame:
    """Aggregate daily counts by month, and add same-month sales and the latest prior sales.

    Sales are not available until the month ends. ``known_quantity`` is the latest value available
    at forecast time, and ``known_age`` is its age in months.
    """
    totals = days.groupBy(
        "office_id", F.year("date_t").alias("year"), F.month("date_t").alias("month")
    ).agg(F.sum("cnt").alias("total_cnt"))
    month_index = month_number(F.col("year"), F.col("month"))
    lookback_window = Window.partitionBy(OFFICE).orderBy("year", "month")
    lookback_window = lookback_window.rowsBetween(Window.unboundedPreceding, -1)
    sales_month = F.when(F.col("sale_quantity").isNotNull(), month_index)
    return (
        totals.join(_select_monthly_volumes(clean_volumes(volumes)), _MONTH_KEY, "full")
        .withColumns(
            {
                "known_quantity": F.last("sale_quantity", ignorenulls=True).over(
                    lookback_window
                ),
                "known_age": month_index - F.max(sales_month).over(lookback_window),
            }
        )
        .where(F.col("total_cnt").isNotNull())
    )


def _select_monthly_volumes(volumes: DataFrame) -> DataFrame:
    renamed = volumes.withColumnsRenamed({"sale_year": "year", "sale_month": "month"})
    return renamed.select(*_MONTH_KEY, "sale_quantity")


def _rejection_reason() -> Column:
    is_valid_month = F.col("sale_year").between(2000, 2099) & F.col(
        "sale_month"
    ).between(1, 12)
    is_invalid_quantity = finite(F.col("sale_quantity")).isNull()
    return F.when(
        is_valid_month, F.when(is_invalid_quantity, "bad_quantity")
    ).otherwise("bad_month")
