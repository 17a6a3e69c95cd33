"""Builders for small test tables. All events, users and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedscope.sources.logs import Logs, conform_messages

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")

_FEED = {
    "user_id": _LONG,
    "post_id": _LONG,
    "action": _TEXT,
    "time": _TIME,
    "gender": _INT,
    "age": _INT,
    "os": _TEXT,
    "source": _TEXT,
    "exp_group": _INT,
}
COLUMNS = {
    "feed_actions": _FEED,
    "late_feed_actions": {**_FEED, "arrived_at": _TIME},
    "message_actions": {
        "user_id": _LONG,
        "reciever_id": _LONG,
        "time": _TIME,
        "gender": _INT,
        "os": _TEXT,
        "source": _TEXT,
    },
    "feed_export": {"line_id": _LONG, "line_text": _TEXT},
    "experiments": {
        "experiment_id": _LONG,
        "first_date": pa.date32(),
        "last_date": pa.date32(),
        "control_group": _INT,
        "treatment_group": _INT,
    },
    "events": {"ts": pa.timestamp("us"), "event_type": _TEXT, "value": pa.float64()},
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def july(day: int) -> date:
    return date(2022, 7, day)


def make_event(
    user: int, time: str | datetime, action: str | None = "view", **overrides: object
) -> dict:
    """Build a feed row, using defaults for unspecified columns."""
    defaults = {
        "post_id": 1,
        "gender": 0,
        "age": 20,
        "os": "iOS",
        "source": "ads",
        "exp_group": 1,
    }
    time = parse_utc(time) if isinstance(time, str) else time
    return {"user_id": user, "time": time, "action": action, **defaults, **overrides}


def message(
    sender: int, receiver: int | None, time: str | datetime, **overrides: object
) -> dict:
    """Build a message row."""
    return make_event(sender, time, reciever_id=receiver, **overrides)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_logs(
    spark: SparkSession, feed: Iterable[dict], messages: Iterable[dict] = ()
) -> Logs:
    return Logs(
        make_df(spark, "feed_actions", feed),
        conform_messages(make_df(spark, "message_actions", messages)),
    )


def make_units_df(
    spark: SparkSession, control: Iterable[tuple], treatment: Iterable[tuple]
) -> DataFrame:
    """Build the units of one experiment from (likes, views) pairs, with group 0 as the control."""
    rows = [
        (1, group, group == 0, group == 1, user, int(likes), int(views))
        for group, pairs in enumerate((control, treatment))
        for user, (likes, views) in enumerate(pairs, start=group * 10**10)
    ]
    schema = (
        "experiment_id long, exp_group int, is_control boolean, is_treatment boolean, "
        "user_id long, likes long, views long"
    )
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "try_divide(likes, views) AS ctr"
    )


def make_series_df(spark: SparkSession, values: Iterable[float | None]) -> DataFrame:
    """Build a series for the "views" metric, using zero-based indexes instead of timestamps."""
    doubles = (None if value is None else float(value) for value in values)
    rows = [("views", index, value) for index, value in enumerate(doubles)]
    return spark.createDataFrame(rows, "metric string, ts int, value double")


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write a dataset in which every table except experiments is empty."""
    return write_tables(output_dir, experiments=_make_experiments())


def write_edge_case_tables(output_dir: Path) -> str:
    """Write tables with many nulls, duplicates, confusable strings, boundary values and user skew."""
    rng = random.Random(7)
    late_rows = [
        {**row, "arrived_at": parse_utc("2022-07-27")}
        for row in _make_random_events(rng, 12)
    ]
    late_rows.append(
        make_event(3, "2022-05-05 05:05", arrived_at=parse_utc("2022-05-09"))
    )
    # Each log has an outage on a different day of the last week.
    feed = [
        row for row in _make_random_events(rng, 5000) if row["time"].date() != july(21)
    ]
    messages = [
        row for row in _make_random_events(rng, 2500) if row["time"].date() != july(23)
    ]
    spike_events = [make_event(7, "2022-07-27 17:50", exp_group=None)] * 300
    return write_tables(
        output_dir,
        feed_actions=[
            *feed,
            *_make_boundary_events(),
            *_make_degenerate_arms(),
            *spike_events,
        ],
        message_actions=[*messages, *_make_boundary_events()],
        late_feed_actions=late_rows,
        feed_export=(
            {"line_id": 3 * n, "line_text": line}
            for n, line in enumerate(_make_export_lines())
        ),
        experiments=_make_experiments(),
        events=_make_measurements(rng),
    )


def _make_random_events(rng: random.Random, count: int) -> list[dict]:
    """Generate rows that fit either log schema, skewed so that one user has about a third."""
    users = [*range(1, 60), -5, 2**63 - 1, 2**63 - 2, -(2**63), 5_000_000_001]
    days = [
        *(july(day) for day in range(1, 29) if day != 10),
        date(2022, 3, 13),
        date(2022, 3, 29),
    ]
    os_values = [*["iOS", "Android"] * 5, None, "", "ios", "iOS ", "ｉOS", "x" * 40_000]
    rows = []
    for _ in range(count):
        day = rng.choice([*days, *[july(26), july(27)] * 6])
        offset = timedelta(minutes=15 * rng.choice([0, 9, 10, *range(64, 74), 96]))
        jitter = timedelta(microseconds=rng.choice([0, -1, 1, 450_000_000]))
        new_user = 1000 + day.toordinal() if day != july(22) else 1
        user = 7 if rng.random() < 1 / 3 else rng.choice([*users, new_user, new_user])
        row = make_event(
            user,
            parse_utc(str(day)) + offset + jitter,
            rng.choice([*["view"] * 9, *["like"] * 3, None, "View", "like ", ""]),
            post_id=rng.choice([*range(14), None, 2**40]),
            gender=rng.choice([*[user % 2] * 6, None, -1, 2]),
            age=rng.choice([*[18 + user % 4] * 6, None, -1, 999]),
            os=rng.choice(os_values),
            source=rng.choice([*["ads", "organic"] * 6, None, " ads", "📨", "ａds"]),
            exp_group=rng.choice([*[user % 4] * 12, None, -1, 2]),
            reciever_id=rng.choice([*users, *[8] * 20, user, None, None, 999]),
        )
        rows += [row] * rng.choice([*[1] * 20, 2, 3])
    return rows


def _make_boundary_events() -> list[dict]:
    """Build events for users who return after exactly 119 and 120 days."""
    start = parse_utc("2022-03-20 12:00")
    return [
        make_event(gap, start + timedelta(days))
        for gap in (119, 120)
        for days in (0, gap)
    ]


def _make_degenerate_arms() -> list[dict]:
    """Build events where groups 10 and 11 have zero variance, 12 has one user and 13 has no views."""
    arms = {
        10: (range(7), ["like", *["view"] * 10]),
        11: (range(5, 11), ["like", *["view"] * 3]),
        12: ([1], ["like", "like", "view"]),
        13: (range(3), ["like", None]),
    }
    return [
        make_event(
            200 + user, f"2022-07-{14 + user % 3} 10:00", action, exp_group=group
        )
        for group, (users, actions) in arms.items()
        for user in users
        for action in actions
    ]


def _make_experiments() -> list[dict]:
    week = july(13), july(19)
    comparisons = [
        (july(6), july(12), 2, 3),
        (*week, 1, 2),
        (*week, 2, 2),
        (july(20), date.max, 0, -1),
        (date(2022, 1, 1), july(11), 3, 0),
        (july(19), july(13), 0, 1),
        *(
            (*week, a, b)
            for a, b in [(3, 7), (10, 11), (10, 10), (12, 1), (13, 1), (1, 13)]
        ),
    ]
    return [
        dict(zip(COLUMNS["experiments"], (n, *row)))
        for n, row in enumerate(comparisons, -2)
    ]


def _make_export_lines() -> list[str | None]:
    """Build a valid export line and deliberately corrupted variants of it."""
    valid_fields = [
        "1",
        "2",
        "view",
        "2022-03-13 02:30:00",
        "1",
        "30",
        "iOS",
        "ads",
        "0",
    ]
    numbers = [
        r"\N",
        "",
        "-0",
        "007",
        "+7",
        " 7",
        "7\n",
        "7\r",
        "1.0",
        "1e3",
        "２",
        "-",
        "0x1",
    ]
    int_boundaries = [
        str(n)
        for limit in (2**31, 2**63)
        for n in (limit - 1, limit, -limit, -limit - 1)
    ]
    timestamps = [
        *(
            f"{day} 00:00:00"
            for day in ("0001-01-01", "0000-01-01", "1582-10-10", "9999-12-31")
        ),
        *(
            f"{day} 10:00:00"
            for day in ("2020-02-29", "2022-02-29", "2022-13-01", "2022-7-01")
        ),
        *(
            f"2022-07-01{suffix}"
            for suffix in ("", " 24:00:00", " 23:59:60", "T10:00:00")
        ),
        *(f"2022-07-01 10:00:00{suffix}" for suffix in ("Z", "\n")),
        r"\N",
    ]
    replacements = [
        *(
            (index, text)
            for index in (0, 1, 8)
            for text in [*numbers, *int_boundaries, "0" * 500 + "1"]
        ),
        *((3, text) for text in timestamps),
        *((6, text) for text in ("", r"\N", r"\\N", " iOS", '"iOS"', "NULL")),
    ]
    lines = [
        "\t".join([*valid_fields[:index], text, *valid_fields[index + 1 :]])
        for index, text in replacements
    ]
    valid_line = "\t".join(valid_fields)
    return [
        valid_line,
        valid_line,
        *lines,
        None,
        "",
        valid_line + "\t",
        valid_line[:12],
        "\t" * 8,
        "\t".join(_FEED),
    ]


def _make_measurements(rng: random.Random) -> list[dict]:
    special_values = [None, float("nan"), float("inf"), float("-inf")]
    rows = [
        {
            "ts": datetime(2022, 3, 12) + timedelta(minutes=rng.randrange(3600)),
            "event_type": rng.choice(["click", "Click", "", None]),
            "value": (
                rng.choice(special_values) if rng.random() < 0.2 else rng.gauss(5, 9)
            ),
        }
        for _ in range(600)
    ]
    return [*rows, {"ts": None, "event_type": "click", "value": 1.0}]
