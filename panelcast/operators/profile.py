"""Data profiling: dataset sizes, completeness, weekday statistics, previews and upload progress."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from panelcast.domain import BRAND_GROUPS, COUNT_KEY, DAY_KEY, OFFICE, WEEKDAYS
from panelcast.functions.brands import count_non_null_elements, sum_brand_elements
from panelcast.functions.dates import is_weekend, format_slash_date
from panelcast.operators.days import brand_rows
from panelcast.operators.ordering import running_totals
from panelcast.operators.timeline import with_ordinals
from panelcast.sources.folders import checkpoint


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and its count of non-null, non-NaN values."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def dataset_sizes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and days per dataset and office, with per-office and overall row shares."""
    tagged_dfs = (
        df.select(*DAY_KEY, F.lit(name).alias("dataset"))
        for name, df in datasets.items()
    )
    sizes = checkpoint(
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("office_id", "dataset")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("date_no").alias("days"))
    )
    n_rows = F.col("n_rows")
    shares = [
        F.sum(F.when(F.col("dataset") == name, n_rows)) / F.sum(n_rows)
        for name in datasets
    ]
    overall_shares = sizes.select(
        F.map_from_arrays(F.lit(list(datasets)), F.array(*shares))
    ).scalar()
    return sizes.withColumns(
        {
            "share": n_rows / F.sum(n_rows).over(Window.partitionBy(OFFICE)),
            "overall_share": overall_shares[F.col("dataset")],
        }
    )


def weekday_stats(counts: DataFrame) -> DataFrame:
    """Compute the min, max and mean of individual counts and daily totals by office and weekday."""
    daily_stats = counts.groupBy(*DAY_KEY, "day_of_week").agg(
        F.count("*").alias("n"),
        F.min("cnt").alias("min_cnt"),
        F.max("cnt").alias("max_cnt"),
        F.sum("cnt").alias("total"),
    )
    return daily_stats.groupBy("office_id", "day_of_week").agg(
        F.sum("n").alias("n"),
        F.min("min_cnt").alias("min_cnt"),
        F.max("max_cnt").alias("max_cnt"),
        (F.sum("total") / F.sum("n")).alias("mean_cnt"),
        F.count("*").alias("days"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.avg("total").alias("mean_total"),
    )


def brand_group_totals(days: DataFrame) -> DataFrame:
    """Return the number of brands, total and daily share of each non-empty brand group per day."""
    group_structs = (
        F.struct(
            F.lit(name).alias("brand_group"),
            count_non_null_elements("brand_counts", brands).alias("brands"),
            sum_brand_elements("brand_counts", brands).alias("total_cnt"),
        )
        for name, brands in BRAND_GROUPS.items()
    )
    return (
        days.select(*DAY_KEY, "cnt", F.inline(F.array(*group_structs)))
        .where("brands > 0")
        .withColumn("share", F.try_divide("total_cnt", "cnt"))
        .drop("cnt")
    )


def summarize_offices(days: DataFrame, sizes: DataFrame) -> DataFrame:
    """Summarize a daily series by office: dataset sizes, count statistics and peak day.

    ``sizes`` is the output of ``dataset_sizes`` for the history and horizon datasets.
    """
    metric_exprs = {
        "mean_cnt": "avg(cnt)",
        "median_cnt": "median(cnt)",
        "max_cnt": "max(cnt)",
        "mode_cnt": "mode(cnt, true)",
        "weekday_mean": "avg(cnt) FILTER (WHERE NOT on_weekend)",
        "weekend_mean": "avg(cnt) FILTER (WHERE on_weekend)",
        "peak_date_no": "min(date_no) FILTER (WHERE total = peak)",
        "peak_total": "max(total)",
    }
    peak = F.max("cnt").over(Window.partitionBy(OFFICE))
    office_stats = (
        brand_rows(days.withColumns({"total": F.col("cnt"), "peak": peak}))
        .withColumn("on_weekend", is_weekend(F.col("day_of_week")))
        .groupBy(OFFICE)
        .agg(*(F.expr(expr).alias(name) for name, expr in metric_exprs.items()))
    )
    office_sizes = sizes.groupBy(OFFICE).agg(
        F.expr("sum(IF(dataset = 'history', n_rows, 0))").alias("history_rows"),
        F.expr("sum(IF(dataset = 'horizon', n_rows, 0))").alias("horizon_rows"),
        F.expr("sum(IF(dataset = 'history', days, 0))").alias("days"),
    )
    return office_sizes.join(office_stats, OFFICE)


def preview(
    days: DataFrame, n_rows: int = 5, slice_range: range = range(380, 420)
) -> DataFrame:
    """Return the ``head``, ``tail`` and a ``slice`` of the counts in key order, with row positions.

    Every day has at least one count, so the first n counts fall within the first n days. Each task
    therefore keeps only its top n days, which avoids a global sort.
    """

    def top_n_with_position(
        limit: int, sort_order: Callable[[str], Column]
    ) -> DataFrame:
        counts = brand_rows(days.orderBy(*map(sort_order, DAY_KEY)).limit(limit))
        row_number = F.row_number().over(Window.orderBy(*map(sort_order, COUNT_KEY)))
        return counts.withColumn("position", row_number - 1).where(
            F.col("position") < limit
        )

    position = F.col("position")
    total_rows = days.select(F.sum(count_non_null_elements("brand_counts"))).scalar()
    sections = {
        "head": top_n_with_position(n_rows, F.asc),
        "slice": top_n_with_position(slice_range.stop, F.asc).where(
            position >= slice_range.start
        ),
        "tail": top_n_with_position(n_rows, F.desc).withColumn(
            "position", total_rows - 1 - position
        ),
    }
    tagged_dfs = (
        df.select(
            F.lit(name).alias("section"), "position", *COUNT_KEY, "day_of_week", "cnt"
        )
        for name, df in sections.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def weekday_series(days: DataFrame) -> DataFrame:
    """Index each weekday's counts sequentially across offices, given a persisted daily series.

    ``position`` is the row's index within its office and weekday, offset by that weekday's row
    count in all preceding offices. The output is range-partitioned by office, and each partition
    is sorted by weekday and position.
    """
    weekday_sizes = (
        brand_rows(days)
        .groupBy(OFFICE)
        .agg(
            *(
                F.expr(f"count_if(day_of_week = {day})").alias(f"n{day}")
                for day in WEEKDAYS
            )
        )
    )
    offsets = running_totals(
        checkpoint(weekday_sizes), [], "office_id", weekday_sizes.columns[1:]
    ).select(
        "office_id", F.array(*(f"n{day}_before" for day in WEEKDAYS)).alias("starts")
    )
    weekday_window = Window.partitionBy("day_of_week", "office_id").orderBy(
        "date_no", "brand"
    )
    position = (
        F.expr("starts[day_of_week - 1]") + F.row_number().over(weekday_window) - 1
    )
    partitioned_days = days.join(offsets.hint("merge"), OFFICE).repartitionByRange(
        *OFFICE
    )
    return brand_rows(partitioned_days).select(
        *COUNT_KEY, "day_of_week", "cnt", position.alias("position")
    )


def opening_series(days: DataFrame, limit: int = 50) -> DataFrame:
    """Return each office's first ``limit`` counts as (date, count, brand) for a stream graph."""
    # Every day has at least one count, so the first n counts fall within the first n days.
    counts = brand_rows(with_ordinals(days).where(F.col("ordinal") < limit))
    position = (
        F.row_number().over(Window.partitionBy(OFFICE).orderBy("date_no", "brand")) - 1
    )
    return counts.select(
        "office_id",
        position.alias("position"),
        format_slash_date("date_t").alias("date_text"),
        "cnt",
        F.col("brand").cast("string").alias("brand_text"),
    ).where(F.col("position") < limit)


def upload_coverage(registrations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct days and keys per upload date, along with cumulative distinct keys.

    Only HyperLogLog sketches with 2 ** ``precision`` buckets are shuffled; the default has about
    1% relative error. The cumulative union processes one sketch per upload date.
    """

    def build_sketch(key_cols: list[str]) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*key_cols), precision)

    running_window = Window.orderBy("upload_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        registrations.where(F.col("brand").isNotNull())
        .groupBy(F.col("received_at").cast("date").alias("upload_date"))
        .agg(
            F.count("*").alias("n_rows"),
            build_sketch(DAY_KEY).alias("day_sketch"),
            build_sketch(COUNT_KEY).alias("key_sketch"),
        )
        .select(
            "upload_date",
            "n_rows",
            F.hll_sketch_estimate("day_sketch").alias("days"),
            F.hll_sketch_estimate("key_sketch").alias("keys"),
            F.hll_sketch_estimate(
                F.hll_union_agg("key_sketch").over(running_window)
            ).alias("keys_so_far"),
        )
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        value = df[field.name]
        if isinstance(field.dataType, DoubleType | FloatType):
            value = F.when(~F.isnan(value), value)
        column_stats.append(
            F.struct(
                F.lit(field.name),
                F.lit(position),
                F.lit(field.dataType.simpleString().removesuffix("_ntz")),
                F.count(value),
            ).cast(
                "struct<column_name string, position int, type_name string, non_missing bigint>"
            )
        )
    return df.agg(
        F.count("*").alias("n_rows"), F.array(*column_stats).alias("entries")
    ).select(F.lit(table_name).alias("table_name"), "n_rows", F.inline("entries"))
