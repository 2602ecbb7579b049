"""Test distributions against hand-computed values and approximations against exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from panelcast.models.clustering import cluster_profiles
from panelcast.operators import distributions
from panelcast.queries import exploration, shared_sql
from tests.support import get_latest_run_folder, read_csv, values, with_settings

COUNTS = [5, 7, 10, 20, 30, 40, 50]


@pytest.fixture
def frequencies(table):
    return lambda counts: distributions.value_frequencies(
        table(zip(counts), "cnt int"), "cnt"
    )


def test_describe_interpolates_quantiles_and_handles_sparse_columns(table):
    df = table(
        [(n, 3 if n == 5 else None, None) for n in COUNTS], "a int, b int, c int"
    )
    no_nulls, single_value, all_nulls = values(
        distributions.describe(df, ["a", "b", "c"])
    )
    assert no_nulls[1:] == pytest.approx((7, 23.142857, 17.439692, 5, 8.5, 20, 35, 50))
    assert single_value == ("b", 1, 3, None, 3, 3, 3, 3, 3)
    assert all_nulls == ("c", 0, *[None] * 7)


@pytest.mark.parametrize(
    ("counts", "figures"),
    [(COUNTS, (7, 5, 7, 20, 40, 50)), ([-4, None, 4], (2, -4, -4, 0, 4, 4))],
)
def test_box_plot_ranks_are_clamped(frequencies, counts, figures):
    assert values(distributions.box_plot(frequencies(counts), "cnt")) == [figures]


@pytest.mark.parametrize(
    ("counts", "sizes"), [(COUNTS, [4, 1, 2]), ([9, 9], [2, 0, 0]), ([], [])]
)
def test_histogram_assigns_boundary_values_to_lower_bin(frequencies, counts, sizes):
    histogram_df = distributions.histogram(frequencies(counts), "cnt", bins=3)
    assert [size for _, size in values(histogram_df, "bin", "n")] == sizes


def test_smoothing_is_null_until_window_is_full(frequencies):
    frequencies_df = frequencies([1, 1, 2, 5, 5, 5, 9, 9, 9, 9])
    rows = values(distributions.smoothed_shares(frequencies_df, "cnt", width=3))
    assert [row[2] for row in rows] == pytest.approx([0.2, 0.1, 0.3, 0.4])
    assert [row[3] for row in rows] == pytest.approx([None, None, 0.2, 0.8 / 3])


def test_approx_quantiles_are_within_rank_tolerance(spark, odd_dir, odd_sql):
    exact_sql = "SELECT office_id, list(cnt ORDER BY cnt) FROM registrations WHERE cnt IS NOT NULL"
    counts = dict(odd_sql.sql(f"{exact_sql} GROUP BY ALL").fetchall())
    estimates = values(exploration.approx_count_quantiles(spark, odd_dir))
    assert len(estimates) == 4 * len(counts)
    for office, percentile, n, estimate in estimates:
        lower_rank, upper_rank = (
            bisect_fn(counts[office], estimate)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert n == len(counts[office]) and lower_rank < upper_rank
        assert (
            lower_rank - 0.005 * n <= n * percentile / 100 <= upper_rank + 1 + 0.005 * n
        )


def test_approx_upload_coverage_is_within_tolerance(spark, odd_dir, odd_sql):
    exact_rows = odd_sql.sql("""
        WITH keys AS (
            SELECT received_at::DATE AS upload, office_id, date_no, brand,
                upload = min(upload) OVER (PARTITION BY office_id, date_no, brand) AS is_new
            FROM registrations WHERE brand IS NOT NULL
        )
        SELECT upload, count(*), count(DISTINCT (office_id, date_no)),
            count(DISTINCT (office_id, date_no, brand)),
            sum(count(DISTINCT (office_id, date_no, brand)) FILTER (is_new)) OVER (ORDER BY upload)
        FROM keys GROUP BY upload ORDER BY upload
    """).fetchall()
    estimates = values(exploration.approx_upload_coverage(spark, odd_dir))
    for estimate, expected in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_clustering_halves_inertia_and_reports_centroid_distances(
    spark, small_dir, small_sql
):
    dated_counts = small_sql.sql(
        f"WITH {shared_sql.DAYS} SELECT *, month(date_t) AS month FROM dated_counts"
    ).df()
    totals = dated_counts.pivot_table(
        "cnt", ["office_id", "brand"], "month", "sum", fill_value=0
    )
    profiles = totals.div(totals.sum(axis=1), axis=0)
    assignments = exploration.cluster_brand_series(spark, small_dir).toPandas()
    assignments = assignments.set_index(["office_id", "brand"]).sort_index()

    offsets = profiles - profiles.groupby(assignments.cluster.to_numpy()).transform(
        "mean"
    )
    np.testing.assert_allclose(
        assignments.distance, np.linalg.norm(offsets, axis=1), atol=1e-12
    )
    assert set(assignments.cluster) <= set(range(5))
    assert (assignments.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize("size", [0, 2])
def test_clustering_handles_fewer_profiles_than_clusters(table, size):
    schema = "office_id bigint, brand int, profile array<double>"
    profiles_df = table([(1, brand, [1 / 12] * 12) for brand in range(size)], schema)
    assert values(cluster_profiles(profiles_df), "distance") == [(0.0,)] * size


def test_weekday_partitions_are_sorted_across_part_files(spark, odd_dir):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exploration.weekday_series(spark, odd_dir)
    partition_dirs = list(
        get_latest_run_folder(spark, "weekday_series").glob("series/day_of_week=*")
    )
    assert len(partition_dirs) == 7
    for partition_dir in partition_dirs:
        parts = [
            pd.read_parquet(part).position
            for part in sorted(partition_dir.glob("part-*"))
        ]
        assert list(pd.concat(parts)) == list(range(sum(map(len, parts))))


def test_report_table_counts_match_summary(spark, odd_dir):
    summary = exploration.exploration_report(spark, odd_dir).toPandas()
    run_dir = get_latest_run_folder(spark, "exploration_report")
    row_count = summary.history_rows.sum()
    for name in ("summary", "box_plot", "histogram", "frequencies", "weekdays"):
        assert read_csv(run_dir / name).n.sum() == row_count, name
    assert (
        read_csv(run_dir / "sizes").query("dataset == 'history'").n_rows.sum()
        == row_count
    )
    assert len(read_csv(run_dir / "daily_totals")) == summary.days.sum()
    assert (
        len(read_csv(run_dir / "opening_series"))
        == summary.history_rows.clip(upper=50).sum()
    )
