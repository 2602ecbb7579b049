"""Distributions of integer columns: frequencies, exact quartiles, histograms and sketches.

Exact statistics are computed from a frequency table, which is pre-aggregated before the shuffle
and ranked in blocks, so a group's values are never collected into a single partition. Operators
that take a frequency table scan it more than once, so checkpoint it first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import OFFICE
from panelcast.functions.numbers import squared
from panelcast.operators.ordering import running_totals
from panelcast.session import small_table
from panelcast.sources.folders import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null value per group as ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n"))
    )


def with_cumulative_frequencies(
    frequencies: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the running totals required by the summary functions, unless already present.

    To compute several summaries, call this once and persist the result.
    """
    if "n_before" in frequencies.columns:
        return frequencies
    weights = {"mass": F.col(column).cast("double") * F.col("n"), "values": F.lit(1)}
    return running_totals(frequencies.withColumns(weights), by, column, ["n", *weights])


def summarize(frequencies: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's count, mean, sample standard deviation, min, max and quartiles.

    Quartiles are exact and interpolated at rank 1 + (n - 1)p.
    """
    mean = F.col("mass_total") / F.col("n_total")
    sum_of_squares = F.sum(F.col("n") * squared(F.col(column) - mean))
    return (
        with_cumulative_frequencies(frequencies, column, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.max(mean).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1)).alias("std"),
            *_five_number_summary(column, lambda n, p: 1 + (n - 1) * p),
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize several columns in one scan, returning a row even for empty or all-null columns."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    frequencies = checkpoint(value_frequencies(unpivoted, "value", ["column_name"]))
    column_names = small_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    summary = summarize(frequencies, "value", ["column_name"])
    return column_names.join(summary, "column_name", "left").fillna({"n": 0})


def box_plot(frequencies: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's count and five-number summary, with quartiles at rank (n + 1)p."""
    return (
        with_cumulative_frequencies(frequencies, column, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *_five_number_summary(column, lambda n, p: (n + 1) * p),
        )
    )


def smoothed_shares(frequencies: DataFrame, column: str, width: int = 30) -> DataFrame:
    """Add each value's ``share`` and its trailing moving average over ``width`` distinct values.

    ``smoothed`` is null until the window is full.
    """
    cumulative = with_cumulative_frequencies(frequencies, column)
    window_starts = cumulative.select(
        (F.col("values_before") + width - 1).alias("values_before"),
        F.col("n_before").alias("n_before_window"),
    )
    return cumulative.join(window_starts, "values_before", "left").selectExpr(
        column,
        "n",
        "n / n_total AS share",
        f"(n_before + n - n_before_window) / n_total / {width} AS smoothed",
    )


def frequency_markers(counts: DataFrame, width: int = 30) -> DataFrame:
    """Compute each office's mean ``cnt`` frequency and the ``cnt`` with the peak smoothed share.

    The peak is selected using integer frequencies, so ties are exact and go to the smallest count.
    """
    value_window = Window.partitionBy(OFFICE).orderBy("cnt")
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_before_window = F.lag(F.col("n_so_far") - F.col("n"), width - 1).over(
        value_window
    )
    return (
        value_frequencies(counts, "cnt", OFFICE)
        .withColumn("n_so_far", F.sum("n").over(running_window))
        .withColumn("in_window", F.col("n_so_far") - n_before_window)
        .withColumn("peak", F.max("in_window").over(Window.partitionBy(OFFICE)))
        .groupBy(OFFICE)
        .agg(
            F.count("*").alias("distinct_values"),
            F.avg("n").alias("mean_frequency"),
            (F.max("peak") / F.sum("n") / width).alias("peak_smoothed"),
            F.expr("min(cnt) FILTER (WHERE in_window = peak)").alias("peak_cnt"),
        )
    )


def histogram(frequencies: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Build an equal-width histogram from the minimum to the maximum, including empty bins.

    Bins are right-closed, and the first also includes the minimum. Binning uses integer
    arithmetic, so a value on an edge always falls in the lower bin.
    """
    bounds = frequencies.select(
        F.struct(F.min(column).alias("low"), F.max(column).alias("high"))
    )
    low, high = (bounds.scalar()[field].cast("bigint") for field in ("low", "high"))
    scale = {"low": low, "span": high - low}
    bin_index = F.expr(
        f"greatest((({column} - low) * {bins} + span - 1) DIV nullif(span, 0), 1)"
    )
    bin_counts = (
        frequencies.withColumns(scale)
        .groupBy(bin_index.alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
    all_bins = frequencies.sparkSession.range(1, bins + 1, numPartitions=1).toDF("bin")
    return (
        all_bins.join(bin_counts, "bin", "left")
        .withColumns(scale)
        .where(F.col("low").isNotNull())
        .selectExpr(
            "int(bin) AS bin",
            f"low + (bin - 1) * span / {bins} AS lower_edge",
            f"low + bin * span / {bins} AS upper_edge",
            "coalesce(n, 0) AS n",
        )
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each percentile per group using a mergeable, bounded-size sketch.

    Each estimate is an observed value with a rank error of at most n / ``accuracy``.
    """
    estimates = F.percentile_approx(column, [p / 100 for p in percentiles], accuracy)
    estimate_map = F.map_from_arrays(
        F.lit(list(percentiles)), estimates.cast("array<bigint>")
    )
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimate_map.alias("estimates"))
        .select(*by, "n", F.explode("estimates").alias("percent", "estimate"))
    )


def _five_number_summary(
    column: str, rank_fn: Callable[[Column, float], Column]
) -> list[Column]:
    """Build min, quartile and max aggregates over a cumulative frequency table.

    ``rank_fn(n, p)`` returns the rank of quantile p among n values.
    """

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("n_before") < rank, F.col(column))).cast("double")

    aggs = [F.min(column).cast("double").alias("min")]
    for name, quantile in QUARTILES.items():
        rank = F.greatest(rank_fn(F.col("n_total"), quantile), F.lit(1.0))
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        aggs.append((lower + F.max(rank % 1) * (upper - lower)).alias(name))
    return [*aggs, F.max(column).cast("double").alias("max")]
