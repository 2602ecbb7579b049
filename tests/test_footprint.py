"""Tests for output size, shuffles and partition sizing in brand-level jobs."""

from panelcast.models.boosting import TreeSettings
from panelcast.operators import timeline
from panelcast.operators.days import repartition_by_office
from panelcast.operators.volumes import with_volumes
from panelcast.plans import forecast
from panelcast.queries import features, series
from tests.made_up_offices import build_office_tables, list_weekdays
from tests.support import get_latest_run_folder, read_csv, values

TABLES = build_office_tables(
    {1: 5, 2: 50}, list_weekdays("2013-01-01", "2013-02-28"), 30
)
TWO_TREES = TreeSettings(trees=2)


def assert_compressed(output_dir):
    bytes_written = sum(path.stat().st_size for path in output_dir.glob("part-*"))
    assert 0 < bytes_written < len(read_csv(output_dir).to_csv(index=False)) / 2


def write_tables(source, output_dir, *table_names):
    for name in table_names:
        source(**TABLES)(name).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_run_compresses_large_csv_outputs(source, tmp_path):
    forecast.run_forecast(source(**TABLES), str(tmp_path), [TWO_TREES])
    assert_compressed(tmp_path / "stages/features")
    assert_compressed(tmp_path / "fitted_values")


def test_feature_table_is_saved_compressed(spark, source, tmp_path):
    table_names = (
        "registrations",
        "horizon_keys",
        "released_counts",
        "monthly_volumes",
        "work_calendar",
    )
    features_df = features.feature_table(
        spark, write_tables(source, tmp_path, *table_names)
    )
    output_dir = get_latest_run_folder(spark, "feature_table") / "features"
    assert_compressed(output_dir)
    assert len(read_csv(output_dir)) == features_df.count()


def test_date_assignment_partitions_scale_with_report_count(source):
    reports_df = source(**TABLES)("registrations")
    partitioned_df = timeline.build_partitioned_dated_days(
        reports_df, reports_per_task=30
    )
    assert partitioned_df.rdd.getNumPartitions() == 20
    assert values(partitioned_df) == values(timeline.build_dated_days(reports_df))


def test_level_shift_adjustment_uses_configured_shuffle_partitions(
    spark, source, tmp_path
):
    adjusted_df = series.adjust_level_shift(
        spark, write_tables(source, tmp_path, "registrations")
    )
    assert get_executed_plan(adjusted_df).count("Exchange") == 2
    assert adjusted_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_sales_join_reuses_office_partitioning(table):
    days_df = table(
        [(1, 2013, 1), (1, 2013, 2), (2, 2013, 1)],
        "office_id long, year int, month int",
    )
    volumes_df = table(
        [(1, 2013, 1, 5.0), (1, 2013, 1, 6.0), (1, None, 2, 7.0)],
        "office_id long, sale_year int, sale_month int, sale_quantity double",
    )
    joined_df = with_volumes(repartition_by_office(days_df).hint("merge"), volumes_df)
    assert "year" not in next(
        line for line in get_executed_plan(joined_df).splitlines() if "Join" in line
    )
    assert values(joined_df) == [(1, 2013, 1, 5.0), (1, 2013, 1, 6.0)]
    unmatched_df = with_volumes(days_df, volumes_df, "left").where(
        "sale_quantity IS NULL"
    )
    assert values(unmatched_df, "office_id", "month") == [(1, 2), (2, 1)]
