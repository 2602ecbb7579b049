"""Build a daily panel for arbitrary keys and groups supplied as dimension tables.

Unlike the ten brands, which have fixed array positions, keys are stored as rows and can have any
type or cardinality. The dense panel is never shuffled. Only the sparse counts and one row per key
and 64-day block (``stretch``) are shuffled; each block is then exploded into dates within its
partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.domain import START_DATE, WEEKDAYS
from panelcast.operators.timeline import with_dates, with_steps

KEY = "series_key"

_DAY_BLOCK_BITS = 6


def build_key_table(
    df: DataFrame, key_col: str, group_col: str, order: str | None = None
) -> DataFrame:
    """Return each distinct non-null ``series_key`` with its nullable ``key_group``.

    Keys are matched exactly. A duplicated key takes the group from its first row by the ``order``
    column, or its smallest group if ``order`` is not given.
    """
    grouped = df.where(df[key_col].isNotNull()).groupBy(df[key_col].alias(KEY))
    return grouped.agg(
        F.min_by(df[group_col], df[order or group_col]).alias("key_group")
    )


def with_recovered_dates(
    counts: DataFrame, start_date: date = START_DATE, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``date_t`` to counts that have only a masked ``date_no`` and its ``day_of_week``.

    Timelines are partitioned by the ``by`` columns, and each begins on ``start_date``. A day's
    weekday is the mode across its rows, with ties going to the smallest. Days without a valid
    weekday get a null date.
    """
    day_key = [*by, "date_no"]
    valid_counts = counts.where(
        F.col("date_no").isNotNull() & F.col("day_of_week").isin(*WEEKDAYS)
    )
    weekday_frequencies = valid_counts.groupBy(*day_key, "day_of_week").count()
    weekday_mode = F.expr("max_by(day_of_week, 8 * count - day_of_week)").alias(
        "day_of_week"
    )
    days = weekday_frequencies.groupBy(day_key).agg(weekday_mode)
    dates = with_dates(with_steps(days, by), start_date, by).select(*day_key, "date_t")
    return counts.join(dates, day_key, "left")


def build_keyed_panel(
    counts: DataFrame,
    keys: DataFrame,
    end_date: date | None = None,
    by: str | None = None,
) -> DataFrame:
    """Build a dense panel with one row per key and date over the date range of ``counts``.

    ``keys`` comes from ``build_key_table``. ``counts`` has ``series_key``, ``date_t`` and ``cnt``,
    and is scanned several times. ``cnt`` is summed per key and date, with gaps filled with 0. Rows
    with a null date are ignored. Rows with an unmatched key add nothing to ``cnt``, but their dates
    extend the range and are not flagged as filler. ``end_date`` overrides the last date
    (inclusive). Empty ``counts`` produce an empty panel.

    If the next step groups by a column of ``keys``, pass it as ``by`` to repartition on that
    column before the blocks are exploded into dates.
    """
    counts = counts.where(F.col("date_t").isNotNull()).withColumn(
        "day", F.unix_date("date_t")
    )
    observed_days = counts.select("day", F.lit(True).alias("is_observed")).distinct()
    end_expr = F.unix_date(F.lit(end_date)) if end_date else F.max("day")
    first, last = (
        F.lit(day).cast("int") for day in counts.agg(F.min("day"), end_expr).first()
    )

    block_counts = (
        counts.groupBy(KEY, "day")
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy(KEY, _day_block(F.col("day")).alias("stretch"))
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "cnt"))).alias("counts"))
    )
    all_blocks = F.when(first <= last, F.sequence(_day_block(first), _day_block(last)))
    start, stop = (F.shiftleft(F.col("stretch") + n, _DAY_BLOCK_BITS) for n in (0, 1))
    # Set the partition count explicitly, or Spark would coalesce based on pre-explode sizes.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_blocks = (
        keys.withColumn("stretch", F.explode(all_blocks))
        .repartition(num_partitions, KEY, "stretch")
        .join(block_counts.hint("merge"), [KEY, "stretch"], "left")
    )
    return (
        (key_blocks.repartition(num_partitions, by) if by else key_blocks)
        .withColumn(
            "day",
            F.explode(F.sequence(F.greatest(start, first), F.least(stop - 1, last))),
        )
        .withColumn("cnt", F.zeroifnull(F.try_element_at("counts", "day")))
        # Safe to broadcast: distinct dates are bounded regardless of the number of keys or counts.
        .join(F.broadcast(observed_days), "day", "left")
        .select(
            *keys.columns,
            F.date_from_unix_date("day").alias("date_t"),
            F.col("is_observed").isNull().alias("is_filler"),
            "cnt",
        )
    )


def find_unmatched_counts(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return counts excluded from the panel for a null key, an unmatched key or a null date."""
    is_complete = F.col(KEY).isNotNull() & F.col("date_t").isNotNull()
    return counts.where(~is_complete).unionByName(
        counts.where(is_complete).join(keys, KEY, "left_anti")
    )


def with_group_flags(
    keys: DataFrame, groups: DataFrame, name_col: str, order: str
) -> DataFrame:
    """Add ``group_flags``, a one-hot encoding of ``key_group`` over ``groups`` sorted by ``order``.

    Flags are never null. Every key stores the full array, so all groups must fit in one row.
    """
    group_entry = F.struct(groups[order].alias("place"), groups[name_col].alias("name"))
    group_names = groups.select(
        F.sort_array(F.collect_list(group_entry))["name"]
    ).scalar()
    flags = F.transform(
        "group_flags", lambda group: (group == F.col("key_group")).eqNullSafe(True)
    )
    return keys.withColumn("group_flags", group_names).withColumn("group_flags", flags)


def _day_block(day: Column) -> Column:
    return F.shiftright(day, _DAY_BLOCK_BITS)
