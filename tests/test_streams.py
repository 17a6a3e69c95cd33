"""Tests that streaming matches batch output across micro-batch splits, restarts and replays."""

from __future__ import annotations

import os
import random
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedscope.operators.experiments import Experiment, create_experiment_table
from feedscope.queries import dataset, reports_sql, streams_sql
from feedscope.session import temporary_settings
from feedscope.sources.logs import Logs, stream_feed, stream_logs
from feedscope.sources.tables import Table
from feedscope.streaming import daily, slots
from feedscope.streaming.closing import DroppedRowsError
from feedscope.streaming.experiments import start_experiment_monitor
from feedscope.streaming.first_seen import start_first_seen
from tests.checks import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    collect_sorted_rows,
)
from tests.tables import make_arrow_table, make_event, july, message, parse_utc

LOG_NAMES = ("feed_actions", "message_actions")


class StreamHarness:
    """Manages an input directory per log and an output directory for the job under test."""

    def __init__(self, spark, root: Path) -> None:
        self._spark = spark
        self._root = root
        self.output = root / "job"
        for name in LOG_NAMES:
            (root / name).mkdir()

    def deliver(self, feed=(), messages=()) -> None:
        for name, rows in zip(LOG_NAMES, (feed, messages)):
            if rows:
                file = self._root / name / f"{uuid.uuid4()}.parquet"
                pq.write_table(make_arrow_table(name, rows), file)

    def logs(self, **options) -> Logs:
        return stream_logs(
            self._spark, *(str(self._root / name) for name in LOG_NAMES), **options
        )

    def run(self, start, **settings):
        return start(self.logs(), str(self.output), **settings).result()

    def forget_last_commit(self) -> None:
        """Delete the latest commit to simulate a crash between writing and committing a batch."""
        commits_dir = self.output / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def inbox(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def make_job_starter(name: str, experiments_df):
    """Return a function that starts the named job given both logs and an output directory."""
    return {
        "summary": daily.start_daily_summary,
        "first_seen": start_first_seen,
        "feed_kpis": lambda logs, output_dir: daily.start_feed_kpis(
            logs.feed, output_dir
        ),
        "experiments": lambda logs, output_dir: start_experiment_monitor(
            logs.feed, experiments_df, output_dir
        ),
    }[name]


def read_logs(data_dir: str) -> list[list[dict]]:
    return [
        pq.read_table(dataset.table_path(data_dir, name)).to_pylist()
        for name in LOG_NAMES
    ]


@pytest.mark.parametrize(
    ("start", "sql"),
    [
        (slots.start_slot_metrics, streams_sql.STREAM_SLOT_METRICS),
        (slots.start_alerts, streams_sql.STREAM_ALERTS),
    ],
    ids=["metrics", "alerts"],
)
def test_slot_streams_handle_restarts_and_replayed_batches(
    inbox, data_dirs, start, sql
):
    rng = random.Random(1)
    logs = read_logs(data_dirs["tricky"])
    cutoffs = [
        parse_utc("2022-07-15 16:40"),
        parse_utc("2022-07-26 17:05"),
        parse_utc("2022-07-26 17:35"),
    ]
    for row in (row for log in logs for row in log):
        arrival_time = row["time"] + timedelta(minutes=rng.uniform(0, 20))
        row["batch"] = sum(arrival_time > cutoff for cutoff in cutoffs)

    for batch in range(len(cutoffs) + 1):
        inbox.deliver(*([row for row in log if row["batch"] == batch] for log in logs))
        result = inbox.run(
            start, lateness="20 minutes" if batch < len(cutoffs) else "0 seconds"
        )
        inbox.forget_last_commit()
    assert assert_matches_sql(result.drop("message"), sql, data_dirs["tricky"]) > 0


@pytest.mark.parametrize("job", ["summary", "first_seen", "feed_kpis", "experiments"])
def test_updating_streams_handle_out_of_order_rows(spark, inbox, data_dirs, job):
    data_dir = data_dirs["tricky"]
    start = make_job_starter(job, dataset.experiments(spark, data_dir))
    sql = {
        "summary": streams_sql.STREAM_DAILY_SUMMARY,
        "first_seen": streams_sql.STREAM_FIRST_SEEN,
        "feed_kpis": reports_sql.FEED_DAILY_KPIS,
        "experiments": streams_sql.STREAM_EXPERIMENT_MONITOR,
    }[job]
    feed, messages = read_logs(data_dir)
    for batch in [
        (feed[:40], messages[::2]),
        (feed[40::2], []),
        (feed[41::2], messages[1::2]),
    ]:
        inbox.deliver(*batch)
        result = inbox.run(start)
        inbox.forget_last_commit()
    assert_matches_sql(result, sql, data_dir)


@pytest.mark.parametrize("start", [slots.start_slot_metrics, slots.start_slot_users])
def test_slot_closes_when_allowed_lateness_expires(inbox, start):
    def ingest_and_get_user_counts(*rows: dict) -> list[tuple]:
        inbox.deliver(rows)
        return collect_sorted_rows(
            inbox.run(start, lateness="10 minutes").select("users_feed")
        )

    inbox.deliver(messages=[message(1, 2, "2022-07-01 10:01")])
    assert (
        ingest_and_get_user_counts(
            make_event(1, "2022-07-01 10:00"), make_event(9, "2022-07-01 10:24:59")
        )
        == []
    )
    assert ingest_and_get_user_counts(
        make_event(2, "2022-07-01 10:14"), make_event(9, "2022-07-01 10:25")
    ) == [(2,)]
    assert ingest_and_get_user_counts(make_event(3, "2022-07-01 10:14")) == [(2,)]


@pytest.mark.parametrize("start", [slots.start_slot_metrics, slots.start_slot_users])
def test_pre_epoch_placeholder_timestamps_are_not_dropped_as_late(inbox, start):
    times = ["0001-01-01", "1969-12-31 23:45", "1970-01-01", "9999-12-31"]
    rows = [message(1, 2, time) for time in times]
    inbox.deliver(rows, rows)
    closed_slots_df = inbox.run(start, max_lead=None).select("ts")
    assert_rows(closed_slots_df, [(parse_utc(time),) for time in times[:-1]])


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (slots.start_slot_metrics, "slots"),
        (slots.start_slot_users, "slot_users"),
        (slots.start_alerts, "slots"),
    ],
)
def test_future_timestamp_does_not_block_subsequent_slots(spark, inbox, start, table):
    slot_starts = [
        parse_utc("2022-07-01 10:00") + timedelta(minutes=15 * n) for n in range(5)
    ]
    for times in ([*slot_starts[:2], parse_utc("2999-01-01")], slot_starts[2:]):
        rows = [message(1, 2, time) for time in times]
        inbox.deliver(rows, rows)
        start(inbox.logs(), str(inbox.output), lateness="0 seconds").complete_result()

    closed_slots_df, batches_df, open_slots_df = (
        spark.read.parquet(str(inbox.output / name))
        for name in (table, "batches", "open/turn=1")
    )
    assert_rows(closed_slots_df.select("ts"), [(time,) for time in slot_starts[:4]])
    assert_rows(
        batches_df.select("batch_id", "dropped_rows", "held_rows"),
        [(0, 0, 2), (1, 0, 0)],
    )
    assert_rows(
        open_slots_df.select("ts").distinct(),
        [(slot_starts[4],), (parse_utc("2999-01-01"),)],
    )


def test_dropped_late_rows_are_reported(inbox, caplog):
    for time in ("2022-07-01 12:00", "2022-07-01 10:00"):
        inbox.deliver([make_event(1, time)] * 3)
        job = slots.start_slot_metrics(inbox.logs(), str(inbox.output))
        job.result()
    assert job.dropped_rows() == 3 and "dropped 3 late rows" in caplog.text
    with pytest.raises(DroppedRowsError):
        job.complete_result()


def test_backfill_retains_state_only_for_open_slot(spark, inbox, data_dirs):
    feed, messages = read_logs(data_dirs["tricky"])
    inbox.deliver(feed, messages)
    assert inbox.run(slots.start_slot_metrics, lateness="0 seconds").count() > 100
    assert (
        spark.read.parquet(str(inbox.output / "open")).select("ts").distinct().count()
        == 1
    )
    assert not (inbox.output / "progress" / "state").exists()


@pytest.mark.parametrize("job", ["summary", "first_seen", "feed_kpis", "experiments"])
def test_storage_and_file_reads_stay_constant_across_similar_batches(
    spark, inbox, monkeypatch, job
):
    input_file_counts = []
    original_read_partitions = Table.read_partitions

    def spy_read_partitions(table, values):
        df = original_read_partitions(table, values)
        input_file_counts.append(len(df.inputFiles()))
        return df

    def count_stored_files_and_rows() -> tuple[int, int]:
        files = list_data_files(inbox.output)
        return len(files), sum(pq.read_metadata(file).num_rows for file in files)

    monkeypatch.setattr(Table, "read_partitions", spy_read_partitions)
    start = make_job_starter(
        job, create_experiment_table(spark, [Experiment(july(1), july(1), 1, 2)])
    )
    costs = []
    for minutes in (range(3), range(3, 21)):
        for time in (f"2022-07-01 10:{minute:02}" for minute in minutes):
            inbox.deliver(
                [make_event(user_id, time) for user_id in range(5)],
                [message(1, 2, time)],
            )
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            running_job = start(inbox.logs(maxFilesPerTrigger=1), str(inbox.output))
        running_job.result()
        assert running_job.query.lastProgress["batchId"] == minutes[-1]
        costs.append((count_stored_files_and_rows(), max(input_file_counts, default=0)))
    assert costs[0] == costs[1]


def test_later_batches_do_not_rewrite_finished_experiment(spark, inbox):
    experiments_df = create_experiment_table(
        spark, [Experiment(july(day), july(day), 1, 2) for day in (1, 2)]
    )
    files = []
    for day in (1, 2):
        inbox.deliver([make_event(1, str(july(day)))])
        result = inbox.run(make_job_starter("experiments", experiments_df))
        files.append(
            {
                file
                for file in list_data_files(inbox.output)
                if "experiment_id=1" in file.parts
            }
        )
    assert files[0] == files[1] != set()
    assert_rows(result.select("experiment_id", "n_control"), [(1, 1), (2, 1)])


@pytest.mark.parametrize(
    ("drops_only", "expected"),
    [
        (True, ["drop in views: 1.00, 90.00% off the slot before"]),
        (
            False,
            [
                "drop in views: 1.00, 90.00% off the slot before",
                "spike in views: 10.00, 100.00% off the slot before",
            ],
        ),
    ],
)
def test_streaming_alerts_include_message(inbox, drops_only, expected):
    views = [5, 5, 5, 5, 5, 10, 1, 5]
    times = [
        parse_utc("2022-07-01") + timedelta(minutes=15 * slot)
        for slot in range(len(views))
    ]
    feed = [
        make_event(1, time) for time, count in zip(times, views) for _ in range(count)
    ]
    inbox.deliver(feed, [message(1, 2, time) for time in times])
    alerts_df = inbox.run(
        slots.start_alerts, lateness="0 seconds", drops_only=drops_only
    )
    assert_rows(alerts_df.select("message"), [(text,) for text in expected])


def test_batch_rewrites_only_affected_date_partitions(inbox):
    inbox.deliver([make_event(1, "2022-07-01"), make_event(1, "2022-07-02")])
    inbox.run(daily.start_daily_summary)
    day1_files, day2_files = (
        list_data_files(inbox.output / f"summary/event_date={july(day)}")
        for day in (1, 2)
    )
    inbox.deliver(messages=[message(1, 2, "2022-07-02")])
    inbox.run(daily.start_daily_summary)
    assert day1_files and day1_files <= list_data_files(inbox.output)
    assert day2_files and day2_files.isdisjoint(list_data_files(inbox.output))


def test_first_seen_updates_for_earlier_events_and_ignores_later_events(inbox):
    inbox.deliver([make_event(1, "2022-07-05", source=None)])
    inbox.run(start_first_seen)
    initial_files = list_data_files(inbox.output)
    inbox.deliver([make_event(1, "2022-07-06", source=None)])
    inbox.run(start_first_seen)
    assert list_data_files(inbox.output) == initial_files

    earlier_rows = [message(1, 2, "2022-07-01", source=None)]
    for batch, product in [
        (([], earlier_rows), "messages"),
        ((earlier_rows, []), "feed"),
    ]:
        inbox.deliver(*batch)
        expected = [(1, None, parse_utc("2022-07-01"), july(1), product)]
        assert_rows(inbox.run(start_first_seen), expected)


@pytest.mark.parametrize(
    ("start", "rows"), [(start_first_seen, 1), (daily.start_daily_summary, 3)]
)
def test_recovers_from_crash_after_first_write_without_data_loss(
    inbox, monkeypatch, start, rows
):
    original_replace = Table.replace

    def replace_then_fail(table, df):
        original_replace(table, df)
        raise InterruptedError

    inbox.deliver([make_event(1, "2022-07-01")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", replace_then_fail)
        inbox.run(start)
    expected_df = start(inbox.logs(), f"{inbox.output}_undisturbed").result()
    assert expected_df.count() == rows
    assert_rows(inbox.run(start), expected_df)


@pytest.mark.parametrize("name", ["feed", "feed.parquet"])
def test_ingests_partition_files_with_old_modification_times(spark, tmp_path, name):
    for day, mtime in ((2, 2_000_000_000), (1, 0)):
        file = tmp_path / name / f"event_date={july(day)}" / "rows.parquet"
        file.parent.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("feed_actions", [make_event(1, str(july(day)))]), file
        )
        os.utime(file, (mtime, mtime))
        feed = stream_feed(spark, str(tmp_path / name))
        result = daily.start_feed_kpis(feed, str(tmp_path / "job")).result()
    assert_rows(result.select("date"), [(july(1),), (july(2),)])


def test_stream_with_trigger_interval_stays_active(inbox):
    inbox.deliver([make_event(1, "2022-07-01")])
    job = daily.start_feed_kpis(inbox.logs().feed, str(inbox.output), every="1 second")
    try:
        job.query.processAllAvailable()
        inbox.deliver([make_event(1, "2022-07-01"), make_event(2, "2022-07-01")])
        job.query.processAllAvailable()
        assert job.query.isActive
        assert_rows(job.read().select("dau", "views"), [(2, 3)])
    finally:
        job.query.stop()
