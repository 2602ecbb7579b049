from datetime import date

import pytest

from panelcast.domain import FEATURES
from panelcast.operators import volumes
from panelcast.queries import features
from panelcast.sources.folders import Records
from tests.support import get_latest_run_folder, read_csv, values

SALES = [
    (1, 2017, month, quantity, 1)
    for month, quantity in enumerate([100.0, 200.0, 300.0, 700.0], 7)
]


def test_months_without_sales_are_dropped_unless_left_joined(source, table):
    volumes_df = volumes.extend_volumes(
        source(monthly_volumes=SALES)("monthly_volumes")
    )
    df = table([(1, 2017, 11), (1, 2017, 12)], "office_id bigint, year int, month int")
    assert values(volumes.with_volumes(df, volumes_df), "month", "sale_quantity") == [
        (11, 400.0)
    ]
    left_joined_df = volumes.with_volumes(df, volumes_df, how="left")
    assert values(left_joined_df, "month", "sale_quantity") == [(11, 400.0), (12, None)]


def test_panel_saves_spine_and_reports_unknown_brands(spark, odd_dir):
    row_count = features.dense_panel(spark, odd_dir).count()
    run_dir = get_latest_run_folder(spark, "dense_panel")
    assert len(read_csv(run_dir / "daily_spine")) * 10 == row_count
    unknown_brands_df = spark.read.parquet(str(run_dir / "unknown_brands")).where(
        "office_id = 1"
    )
    assert values(unknown_brands_df, "segment", "brand") == [
        ("horizon_keys", 20),
        ("registrations", None),
        ("registrations", None),
        ("registrations", 99),
        ("released_counts", None),
        ("released_counts", 20),
    ]


def test_training_matrix_is_partitioned_by_split_and_saves_feature_names(
    spark, small_dir
):
    features.training_matrix(spark, small_dir)
    run_dir = get_latest_run_folder(spark, "training_matrix")
    splits = sorted(path.name for path in (run_dir / "matrix").glob("split=*"))
    assert splits == ["split=score", "split=train", "split=valid"]
    assert Records(spark, str(run_dir)).get("features") == {"names": list(FEATURES)}
