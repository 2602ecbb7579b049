"""Streaming tests with handcrafted input: late data, corrections, restarts and partial failures."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OfficeModels
from panelcast.sources.stored import DEFAULT_BUCKETS, StoredTable
from panelcast.streaming.counts import (
    DailyTotalsStream,
    DateMapStream,
    LabelledHistoryStream,
    PredictionErrorsStream,
)
from panelcast.streaming.feeds import process_available_data, create_stream_source
from panelcast.streaming.files import FileIngestStream
from panelcast.streaming.requests import ForecastRequestStream
from tests.support import UPLOADED_AT, build_reports, values


@pytest.fixture
def feed(spark, source, tmp_path):
    """Return a helper that appends rows by table name, then runs a stream from its checkpoint."""

    def append_and_process(stream, **tables):
        for name in tables:
            source(**tables)(name).write.parquet(
                f"{tmp_path}/feeds/{name}", mode="append"
            )
        process_available_data(
            stream.job(create_stream_source(spark, f"{tmp_path}/feeds"))
        )

    return append_and_process


def test_daily_totals_apply_corrections_and_ignore_stale_reports(spark, feed, tmp_path):
    stream = DailyTotalsStream(spark, str(tmp_path))
    initial_reports = build_reports((1, 1, 2, 2, 10), (1, 1, 2, 3, 20), first_id=5)
    feed(stream, registrations=initial_reports)
    assert values(stream.table.read()) == [(1, 1, 2, 2, 30, 6)]

    older_reports = build_reports((1, 1, 2, 2, 99), (1, 1, 4, 1, 1))
    newer_reports = build_reports((1, 1, 2, 3, 5), first_id=9)
    feed(
        DailyTotalsStream(spark, str(tmp_path)),
        registrations=initial_reports + older_reports + newer_reports,
    )
    assert values(stream.table.read()) == [(1, 1, 4, 3, 16, 9)]


def test_late_arriving_day_updates_subsequent_dates_despite_batch_replay(
    spark, feed, tmp_path
):
    def read_days_of_month():
        return [
            day.day
            for (day,) in values(stream.table.read().where("office_id = 1"), "date_t")
        ]

    stream = DateMapStream(spark, str(tmp_path))
    feed(
        stream,
        registrations=build_reports((1, 1, 2, 1, 1), (1, 3, 3, 1, 1), (2, 1, 2, 1, 1)),
    )
    assert read_days_of_month() == [1, 2]

    def upsert_then_fail(df):
        stream.table.upsert(df)
        raise OSError("stopped before the batch was marked as done")

    failing_stream = DateMapStream(spark, str(tmp_path))
    failing_stream.table.upsert = upsert_then_fail
    with pytest.raises(StreamingQueryException):
        feed(failing_stream, registrations=build_reports((1, 2, 5, 1, 1), first_id=9))
    feed(stream)
    assert read_days_of_month() == [1, 4, 9]
    assert stream.table.read().count() == 4


def test_label_join_handles_either_arrival_order(spark, feed, tmp_path):
    stream = LabelledHistoryStream(spark, str(tmp_path))
    early_releases = build_reports((1, 2, 1, 20))
    feed(stream, horizon_keys=[(1, "A", 1, 3, 1)], released_counts=early_releases)
    assert values(stream.table.read()) == []

    later_releases = build_reports(
        (1, 1, 1, 10), (1, 2, 1, 21), (1, 2, 1, -1), first_id=2
    )
    feed(
        stream,
        horizon_keys=[(1, "A", 2, 4, 1)] * 2,
        released_counts=early_releases + later_releases,
    )
    assert values(stream.table.read(), "date_no", "cnt", "versions") == [
        (1, 10, 1),
        (2, 21, 2),
    ]


def test_releases_are_deduplicated_before_shuffle(spark, source, tmp_path):
    releases = build_reports((1, 2, 1, 20)) * 20_000 + build_reports(
        (1, 2, 1, 21), first_id=2
    )
    get_table = source(horizon_keys=[(1, "A", 2, 4, 1)], released_counts=releases)
    for name in "horizon_keys", "released_counts":
        get_table(name).repartition(2).write.parquet(f"{tmp_path}/feeds/{name}")
    stream = LabelledHistoryStream(spark, str(tmp_path))
    query = (
        stream.job(create_stream_source(spark, f"{tmp_path}/feeds"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    def count_shuffled_rows(node):
        records_written = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(n) for n in range(node.children().size()))
        return (
            records_written.get().value() if records_written.isDefined() else 0
        ) + sum(map(count_shuffled_rows, children))

    assert values(stream.table.read(), "cnt", "versions") == [(21, 2)]
    assert (
        0
        < count_shuffled_rows(
            query._jsq.streamingQuery().lastExecution().executedPlan()
        )
        <= 4
    )
    (state_operator,) = query.lastProgress.stateOperators
    assert any("rocksdb" in metric for metric in state_operator.customMetrics)


def test_revised_actual_replaces_prediction_error_without_precision_loss(
    spark, source, feed, tmp_path
):
    get_table = source(
        outside_predictions=[(1, "run", 1, 1, 1, 1.5), (2, "run", 1, 2, 1, 3.0)]
    )
    stream = PredictionErrorsStream(
        spark, str(tmp_path), get_table("outside_predictions")
    )
    feed(stream, released_counts=build_reports((1, 1, 1, 1), (1, 2, 1, 2_000_000_000)))
    feed(stream, released_counts=build_reports((1, 2, 1, 3), first_id=3))
    assert values(stream.table.read()) == [("run", 1, 2, 0.125)]


def test_batch_writes_files_per_bucket_not_per_task(spark, source, feed, tmp_path):
    keys = [(office, day, 1) for office in range(40) for day in range(20)]
    get_table = source(
        outside_predictions=[(n, "run", *key, 3.0) for n, key in enumerate(keys)]
    )
    stream = PredictionErrorsStream(
        spark, str(tmp_path), get_table("outside_predictions")
    )
    feed(stream, released_counts=build_reports(*((*key, 1) for key in keys)))
    assert values(stream.table.read()) == [
        ("run", office, 20, 4.0) for office in range(40)
    ]
    output_files = list((tmp_path / "actuals").rglob("*.parquet"))
    assert len(output_files) < DEFAULT_BUCKETS + spark.sparkContext.defaultParallelism


def test_reading_changed_offices_uses_broadcast_join(spark, table, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), "office_id bigint")
    stored_table.append(table([(1,), (2,), (3,)], stored_table.schema))
    changed_offices_df = spark.range(3_000_000).selectExpr(
        "id % 2 * 2 + 1 AS office_id"
    )
    result_df = stored_table.read(offices=changed_offices_df)
    assert (
        "BroadcastHashJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(result_df) == [(1,), (3,)]


def test_restarted_request_stream_serves_forecasts_from_saved_model(
    spark, table, feed, tmp_path
):
    day = date(2013, 1, 1)
    schema = "office_id bigint, date_no int, brand int, date_t date, cnt bigint"
    features_df = table([(1, 5, 1, day, 10), (1, 5, 2, day, 30)], schema)
    OfficeModels.fit(features_df, ["brand"], TreeSettings(trees=1)).save(
        f"{tmp_path}/model"
    )

    for requests in (
        [(1, 1, 5, 2, 0), (2, 1, 0, 2, None)],
        [(3, 1, 5, 2, 7), (4, 1, 5, 1, 0)],
    ):
        stream = ForecastRequestStream(
            spark, str(tmp_path), f"{tmp_path}/model", features_df
        )
        feed(stream, forecast_requests=requests)

    assert values(stream.table.read(), "request_id", "date_t", "cnt") == [
        (1, day, 30),
        (2, None, None),
        (3, day, 30),
        (4, day, 10),
    ]


def test_ingest_is_exactly_once_after_failure_between_table_writes(
    spark, feed, tmp_path
):
    # Synthetic file with one intentionally malformed line.
    body = "date\tday_of_week\tbrand\tcnt\n1\t2\t3\t4\njunk\n"
    failing_stream = FileIngestStream(spark, str(tmp_path))
    failing_stream.ledger.append = Mock(side_effect=OSError)
    with pytest.raises(StreamingQueryException):
        feed(
            failing_stream, inbox_files=[(7, 1, "history", "a.txt", body, UPLOADED_AT)]
        )

    stream = FileIngestStream(spark, str(tmp_path))
    feed(stream)

    assert values(stream.history.read()) == [(7, 1, 1, 2, 3, 4)]
    assert values(stream.quarantine.read()) == [(7, 1, 3, "field_count", "junk")]
    assert values(stream.ledger.read()) == [(7, 1, "loaded", 1, 1, 4)]
