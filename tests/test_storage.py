"""Tests for shared folders, stored tables and staged runs, including recovery after interruption."""

from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.operators.days import current_counts
from panelcast.plans import counts_table, preparation
from panelcast.plans.staged_run import StagedRun
from panelcast.queries import dates_sql, features_sql, history, history_sql
from panelcast.sources.folders import (
    Records,
    materialize,
    shared_folder,
    subfolder_sizes,
)
from panelcast.sources.stored import BUCKETS_SETTING, StoredTable
from panelcast.sources.tables import create_parquet_source
from tests.support import (
    assert_matches_sql,
    get_latest_run_folder,
    build_reports,
    values,
)

PAIRS_SCHEMA = "office_id bigint, v string"


def create_stub_session(master, conf):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_stub_session("yarn", {}))
    assert (
        shared_folder(
            create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_document_store_rejects_overwrites(spark, tmp_path):
    store = Records(spark, str(tmp_path / "records"))
    assert store.get("a") is None
    store.put("a", {"text": "é"})
    with pytest.raises(FileExistsError):
        store.put("a", {})
    assert store.get("a") == {"text": "é"}


def test_document_store_returns_latest_sequence_number(spark, tmp_path):
    store = Records(spark, str(tmp_path))
    for number in range(18):
        assert store.last_number() == number
        store.put(number + 1, {})


def test_upserts_replace_whole_rows_and_survive_compaction(spark, table, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["office_id"], max_parts=2
    )
    stored_table.upsert(table([(1, "a"), (2, "b")], PAIRS_SCHEMA))
    stored_table.upsert(table([(2, None), (3, "c")], PAIRS_SCHEMA))
    snapshot_df = stored_table.read()
    assert values(stored_table.read(offices=table([(2,)], "office_id int"))) == [
        (2, None)
    ]

    stored_table.upsert(table([(1, "x")], PAIRS_SCHEMA))
    stored_table.upsert(table([(1, "d")], PAIRS_SCHEMA))

    assert values(stored_table.read()) == [(1, "d"), (2, None), (3, "c")]
    assert (
        len(stored_table.read(offices=table([(1,)], "office_id int")).inputFiles()) == 1
    )
    assert values(snapshot_df) == [(1, "a"), (2, None), (3, "c")]


def test_single_office_batch_reads_and_rewrites_only_its_bucket(spark, table, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["office_id"], max_parts=2
    )
    stored_table.upsert(table([(office, "old") for office in range(60)], PAIRS_SCHEMA))
    initial_files = set(stored_table.read().inputFiles())
    batch_df = table([(7, "new")], PAIRS_SCHEMA)
    (bucket_file,) = stored_table.read(offices=batch_df).inputFiles()
    for _ in range(3):
        stored_table.upsert(batch_df)
    assert len(initial_files) == 8 and initial_files - set(
        stored_table.read().inputFiles()
    ) == {bucket_file}
    assert values(stored_table.read()) == [
        (n, "new" if n == 7 else "old") for n in range(60)
    ]


def test_part_files_are_sorted_by_office_and_office_filter_is_pushed_down(
    spark, table, tmp_path, capsys
):
    stored_table = StoredTable(spark, str(tmp_path), PAIRS_SCHEMA)
    stored_table.append(
        spark.range(4000).selectExpr("id * 37 % 100 AS office_id", "string(id) AS v")
    )
    for part in tmp_path.rglob("*.parquet"):
        office_ids = pq.ParquetFile(part).read()["office_id"].to_pylist()
        assert office_ids == sorted(office_ids)

    result_df = stored_table.read(
        offices=table([(41,), (41,), (None,)], "office_id bigint")
    )
    result_df.explain("formatted")
    assert "LessThanOrEqual(office_id,41)" in capsys.readouterr().out
    assert values(result_df, "office_id") == [(41,)] * 40
    assert stored_table.read(offices=table([], "office_id bigint")).isEmpty()


def test_many_buckets_support_distributed_size_listing_and_reads_by_office(
    spark, table, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), PAIRS_SCHEMA)
    spark.conf.set(BUCKETS_SETTING, "70")
    try:
        stored_table.append(
            spark.range(-300, 300).selectExpr("id AS office_id", "'a' AS v")
        )
    finally:
        spark.conf.unset(BUCKETS_SETTING)

    (output_dir,) = tmp_path.glob("version=1/*")
    sizes = {
        part.parent.name: part.stat().st_size for part in output_dir.glob("*/*.parquet")
    }
    assert subfolder_sizes(spark, str(output_dir)) == sizes and len(sizes) > 60
    requested_offices = [(office,) for office in range(-300, 300, 7)]
    assert (
        values(
            stored_table.read(offices=table(requested_offices, "office_id int")),
            "office_id",
        )
        == requested_offices
    )


def test_compaction_limits_file_count_without_rewriting_large_file(
    spark, table, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), PAIRS_SCHEMA, max_parts=3)
    stored_table.append(
        spark.range(5000).selectExpr("1 AS office_id", "md5(string(id)) AS v")
    )
    (large_file,) = stored_table.read().inputFiles()
    for batch_id in range(12):
        stored_table.append(table([(1, str(batch_id))], PAIRS_SCHEMA), batch_id)
        assert len(stored_table.read().inputFiles()) <= 3
    assert (
        large_file in stored_table.read().inputFiles()
        and stored_table.read().distinct().count() == 5012
    )


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path, monkeypatch):
    stored_table = StoredTable(spark, str(tmp_path), PAIRS_SCHEMA, ["office_id"])
    stored_table.upsert(table([(1, "a")], PAIRS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Records, "put", Mock(side_effect=OSError))
        stored_table.upsert(table([(1, "lost"), (2, "lost")], PAIRS_SCHEMA))
    assert values(stored_table.read()) == [(1, "a")]
    stored_table.upsert(table([(3, "c")], PAIRS_SCHEMA))
    assert values(stored_table.read()) == [(1, "a"), (3, "c")]


def test_merge_reports_is_idempotent_and_ignores_stale_reports(spark, source, tmp_path):
    stored_table = counts_table.counts_table(spark, str(tmp_path))

    def merge(rows):
        batch_df = source(registrations=rows)("registrations")
        return values(
            counts_table.merge_reports(stored_table, batch_df),
            "inserted",
            "updated",
            "added_cnt",
        )

    assert merge(build_reports((1, 1, 2, 1, 10), (1, 1, 2, 2, 20), first_id=5)) == [
        (2, 0, 30)
    ]
    stale_and_new_reports = build_reports((1, 1, 2, 1, 99)) + build_reports(
        (1, 1, 2, 2, 15), first_id=9
    )
    assert merge(stale_and_new_reports) == [(0, 1, -5)]
    assert merge(stale_and_new_reports) == [(0, 0, 0)]
    assert values(stored_table.read(), "brand", "cnt") == [(1, 10), (2, 15)]


def test_merge_labelled_is_idempotent(spark, source, tmp_path):
    def build_counts(*rows):
        return current_counts(
            source(registrations=build_reports(*rows))("registrations")
        )

    stored_table = counts_table.history_table(spark, str(tmp_path))
    stored_table.append(
        build_counts((1, 1, 2, 1, 10)).withColumn("origin", F.lit("history"))
    )
    for _ in range(2):
        counts_table.merge_labelled(
            stored_table, build_counts((1, 1, 2, 1, 99), (1, 2, 3, 1, 7))
        )
        assert values(stored_table.read(), "cnt", "origin") == [
            (7, "released"),
            (10, "history"),
        ]


def test_invalid_reports_are_quarantined_with_first_failure_reason(spark, odd_dir):
    history.clean_registrations(spark, odd_dir)
    quarantine_df = spark.read.parquet(
        str(get_latest_run_folder(spark, "clean_registrations") / "quarantine")
    )
    reason_counts_df = quarantine_df.where("office_id = 1").groupBy("reason").count()
    assert values(reason_counts_df) == [
        ("bad_brand", 2),
        ("bad_count", 2),
        ("bad_weekday", 4),
    ]


def test_resumed_run_reruns_only_incomplete_stages(spark, odd_dir, odd_sql, tmp_path):
    initial_run = StagedRun(spark, str(tmp_path))
    assert not initial_run.start(odd_dir, should_stop=lambda stage: stage == "panel")
    assert list(tmp_path.glob("panel/attempt-1/part-*"))
    with pytest.raises(FileNotFoundError):
        initial_run.read("panel")

    resumed_run = StagedRun(spark, str(tmp_path))
    assert resumed_run.resume()

    assert {path.parent.name for path in tmp_path.glob("*/attempt-2")} == {
        "features",
        "panel",
    }
    assert_matches_sql(
        resumed_run.read("history"), odd_sql, history_sql.MERGE_RELEASED_HISTORY
    )
    assert_matches_sql(resumed_run.read("dates"), odd_sql, dates_sql.RECOVER_DATES)
    assert_matches_sql(resumed_run.read("panel"), odd_sql, features_sql.DENSE_PANEL)
    assert_matches_sql(
        resumed_run.read("features"), odd_sql, features_sql.FEATURE_TABLE
    )


def test_resumed_run_reuses_original_date_recovery_config(spark, small_dir, tmp_path):
    date_config = preparation.Dating(
        date(2013, 1, 8), (2018, 3), "weekday", repair_weeks=True
    )
    StagedRun(spark, str(tmp_path)).start(
        small_dir, date_config, lambda stage: stage == "history"
    )
    resumed_run = StagedRun(spark, str(tmp_path))
    assert resumed_run.resume()

    spine = preparation.prepare_spine(
        create_parquet_source(spark, small_dir), date_config
    )
    sort_keys = [(name, "ascending") for name in ("office_id", "date_t", "brand")]
    staged_features = resumed_run.read("features").toArrow().sort_by(sort_keys)
    assert staged_features["date_t"][0].as_py() == date_config.start
    assert (
        staged_features.columns
        == preparation.explode_feature_spine(spine).toArrow().sort_by(sort_keys).columns
    )
