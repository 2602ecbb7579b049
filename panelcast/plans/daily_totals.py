"""Forecast daily totals across brands, and evaluate the exported results against actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import DAY_KEY, FEATURES, OFFICE
from panelcast.functions.brands import brand_element_exprs
from panelcast.functions.numbers import squared
from panelcast.models.baseline import with_weekday_means
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OFFICE_SETTINGS
from panelcast.operators.days import with_membership
from panelcast.operators.labels import aggregate_actuals_by_day, stage_keys
from panelcast.operators.scoring import totals_per_day, with_total_error
from panelcast.plans import preparation
from panelcast.plans.forecast import train_and_save
from panelcast.plans.preparation import Dating
from panelcast.sources.exports import read_results, write_results, write_stage
from panelcast.sources.folders import save_table
from panelcast.sources.tables import Source


def run_daily_totals(
    source: Source,
    output_dir: str,
    settings: TreeSettings = OFFICE_SETTINGS,
    dating: Dating = Dating(),
) -> DataFrame:
    """Forecast each horizon day's total across brands and write the two-column ``results``.

    The ``totals`` table also includes a ``baseline``: the sum of the same brands' weekday means.
    """
    spine = preparation.prepare_spine(source, dating)
    models = train_and_save(spine, f"{output_dir}/models", FEATURES, settings)
    requested_keys = stage_keys(source("horizon_keys"), dating.stage)
    target_days = with_membership(preparation.filter_due_days(spine), requested_keys)
    target_days = with_weekday_means(
        target_days, preparation.split_at_horizon(spine)[0]
    )
    target_days = target_days.withColumn(
        "usual",
        F.array(*(F.zeroifnull(F.expr(e)) for e in brand_element_exprs("brand_means"))),
    )
    brand_cols = ["usual", "is_member"]
    predictions = models.predict(
        target_days, [*DAY_KEY, *brand_cols], folded=brand_cols
    ).where("is_member")
    baseline = F.sum("usual").alias("baseline")
    totals = save_table(
        totals_per_day(predictions, (), baseline), f"{output_dir}/totals"
    )
    write_results(totals, f"{output_dir}/results", ["date_no", "cnt"], "date_no")
    return totals


def score_daily_totals(released: DataFrame, run_dir: str, output_dir: str) -> DataFrame:
    """Evaluate the result files from ``run_daily_totals`` against subsequently released counts.

    Writes the forecast and baseline mean squared errors to ``errors``, with one row per office
    and an overall row whose office is null.
    """
    spark = released.sparkSession
    results = read_results(spark, f"{run_dir}/results", "date_no int, cnt bigint")
    totals = results.join(spark.read.parquet(f"{run_dir}/totals").drop("cnt"), DAY_KEY)
    scored_days = save_table(
        with_total_error(totals, aggregate_actuals_by_day(released)),
        f"{output_dir}/scored_days",
    )
    errors = scored_days.rollup(*OFFICE).agg(
        F.count("actual_cnt").alias("days"),
        F.avg("squared_error").alias("forecast_mse"),
        F.avg(squared(F.col("baseline") - F.col("actual_cnt"))).alias("baseline_mse"),
    )
    write_stage(errors, f"{output_dir}/errors")
    return scored_days
