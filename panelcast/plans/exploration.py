"""Exploratory analysis of the registration history, producing one table per chart."""

from pyspark.sql import DataFrame

from panelcast.domain import DAY_KEY
from panelcast.operators import distributions, profile
from panelcast.operators.days import brand_rows
from panelcast.operators.labels import LABELLED_STAGE, stage_keys
from panelcast.operators.timeline import build_dated_days, with_ordinals
from panelcast.session import run_concurrently
from panelcast.sources.exports import stage_write_actions
from panelcast.sources.folders import checkpoint, materialize
from panelcast.sources.tables import Source


def explore(source: Source, folder: str) -> DataFrame:
    """Write the chart tables as CSV files and return summary statistics for each office.

    The registration log is scanned once. The chart tables are derived from the materialized daily
    aggregates or their frequency table.
    """
    daily_df = materialize(with_ordinals(build_dated_days(source("registrations"))))
    counts = brand_rows(daily_df)
    horizon_keys = stage_keys(source("horizon_keys"), LABELLED_STAGE).distinct()
    frequencies, sizes = run_concurrently(
        daily_df.sparkSession,
        [
            lambda: checkpoint(distributions.value_frequencies(counts, "cnt")),
            lambda: profile.dataset_sizes({"history": counts, "horizon": horizon_keys}),
        ],
    )
    cumulative_df = checkpoint(
        distributions.with_cumulative_frequencies(frequencies, "cnt")
    )
    tables = {
        "sizes": sizes,
        "summary": distributions.summarize(cumulative_df, "cnt"),
        "box_plot": distributions.box_plot(cumulative_df, "cnt"),
        "histogram": distributions.histogram(frequencies, "cnt").orderBy("bin"),
        "frequencies": distributions.smoothed_shares(cumulative_df, "cnt").orderBy(
            "cnt"
        ),
        "weekdays": profile.weekday_stats(counts),
        "daily_totals": daily_df.select(
            *DAY_KEY, "ordinal", "date_t", "day_of_week", "cnt"
        ),
        "opening_series": profile.opening_series(daily_df),
    }
    run_concurrently(daily_df.sparkSession, stage_write_actions(tables, folder))
    return profile.summarize_offices(daily_df, sizes)
