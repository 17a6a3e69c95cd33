"""Tests for column expressions against known values and independent implementations."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from statistics import NormalDist

import duckdb
import pytest
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedscope.functions import clock, labels, probability, ratios
from feedscope.functions.hashing import hash_bucket
from feedscope.queries.shared_sql import student_tail_sql
from tests.checks import collect_sorted_rows
from tests.tables import july, parse_utc


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(*columns: Column) -> tuple:
        aliased_columns = (
            column.alias(f"c{index}") for index, column in enumerate(columns)
        )
        return collect_sorted_rows(spark.range(1).select(*aliased_columns))[0]

    return evaluate_columns


def double(value: float | None) -> Column:
    return F.lit(value).cast("double")


@pytest.mark.parametrize(
    ("time", "slot"),
    [
        ("2022-07-01 23:59:59.999999", "2022-07-01 23:45"),
        ("2022-07-02 00:00:00.000000", "2022-07-02 00:00"),
        ("2022-03-13 02:44:59.000010", "2022-03-13 02:30"),
        ("1969-12-31 23:59:59.500000", "1969-12-31 23:45"),
    ],
)
def test_dates_slots_and_labels_use_utc(evaluate, time, slot):
    timestamp = clock.assume_utc(F.lit(time).cast("timestamp_ntz"))
    funcs = (
        clock.event_date,
        clock.slot_start,
        labels.clock_label,
        labels.timestamp_label,
    )
    start = datetime.fromisoformat(slot)
    assert evaluate(*(func(timestamp) for func in funcs)) == (
        start.date(),
        start,
        time[11:16],
        time,
    )
    assert evaluate(labels.format_day_hour_label(timestamp)) == (f"{start:%d-%H}",)


def test_open_slot_is_timezone_independent(evaluate):
    now = parse_utc("2022-07-27 18:07")
    timestamps = (
        now,
        now.replace(tzinfo=None),
        now.astimezone(timezone(timedelta(hours=9))),
    )
    assert set(evaluate(*map(clock.open_slot, timestamps))) == {
        datetime(2022, 7, 27, 18)
    }


def test_weeks_start_on_given_weekday(evaluate):
    week_starts = (
        clock.week_start(F.lit(july(day)), "Wednesday") for day in (5, 6, 12, 13)
    )
    assert evaluate(*week_starts) == (date(2022, 6, 29), july(6), july(6), july(13))


@pytest.mark.parametrize("width", [32, 64])
@pytest.mark.parametrize("buckets", [50, 7])
def test_hash_buckets_match_reference_xxhash(spark, width, buckets):
    ids = [*range(-100, 100), 2**31, 2**32 - 1, 5_000_000_001, 2**63 - 1, -(2**63)]
    ids_df = spark.createDataFrame([(n,) for n in ids], "id long")
    for n, bucket in ids_df.select(
        "id", hash_bucket(F.col("id"), buckets, width)
    ).collect():
        id_bytes = (n % 2**width).to_bytes(width // 8, "little")
        assert bucket == xxhash.xxh64_intdigest(id_bytes) % buckets


@pytest.mark.parametrize(
    ("previous", "current", "expected"),
    [
        (4, 3, (-0.25, 0.25, "down")),
        (2, 2, (0, 0, "flat")),
        (0, 5, (None, None, "up")),
        (None, 5, (None, None, None)),
    ],
)
def test_change_ratios_and_trend(evaluate, previous, current, expected):
    funcs = ratios.relative_change, ratios.absolute_change, ratios.trend
    assert (
        evaluate(*(func(double(previous), double(current)) for func in funcs))
        == expected
    )


def test_number_labels(evaluate):
    assert evaluate(
        labels.format_number_label(double(2.25), 1),
        labels.format_number_label(double(3e10)),
        labels.format_percent_label(double(0.1234), signed=True),
        labels.format_percent_label(double(-0.5), 1),
        labels.format_thousands_label(F.lit(12_345)),
        labels.format_percent_label(double(None)),
    ) == ("2.3", "30000000000", "+12.34%", "-50.0%", "12.3k", None)


@pytest.mark.parametrize("x", [0.0, 1e-4, 0.5, 1.96, 8.0, 20.0])
def test_tail_probabilities_match_closed_forms(evaluate, x):
    normal_tail = math.erfc(x / math.sqrt(2))
    actual = evaluate(
        probability.normal_two_sided(double(x)),
        *(probability.student_two_sided(double(-x), double(df)) for df in (1, 2)),
    )
    expected = normal_tail, 1 - 2 / math.pi * math.atan(x), 1 - x / math.sqrt(2 + x * x)
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.mark.parametrize("df", [1e5, 1e7, 1e9, 1e12])
@pytest.mark.parametrize("t", [1e-4, 0.01, 1.96, 4.0])
def test_student_tail_is_accurate_for_large_samples(evaluate, t, df):
    expansion = math.erfc(t / math.sqrt(2)) + NormalDist().pdf(t) * (t**3 + t) / (
        2 * df
    )
    (actual,) = evaluate(probability.student_two_sided(double(t), double(df)))
    assert actual == pytest.approx(expansion, rel=1e-9 + 3000 / df**2)


@pytest.mark.parametrize("t", [8.0, 20.0, 36.0])
def test_large_sample_approximation_is_accurate_in_far_tail(evaluate, t):
    [(expected,)] = duckdb.sql(
        f"SELECT {student_tail_sql(f'{t}::DOUBLE', '10001')}"
    ).fetchall()
    (actual,) = evaluate(probability.student_two_sided(double(t), double(10_001)))
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_tiny_probabilities_are_flushed_to_zero(evaluate):
    flushed = (probability.flush_to_zero(double(p)) for p in (9e-301, 1e-300, None))
    assert evaluate(*flushed) == (0, 1e-300, None)


def test_normal_quantiles_and_null_propagation(evaluate):
    probabilities = [1e-300, 1e-12, 1e-6, 0.07, 0.075, 0.3, 0.5, 0.975, 1 - 1e-13]
    quantiles = evaluate(
        *(probability.normal_quantile(double(p)) for p in probabilities)
    )
    assert quantiles == pytest.approx(
        tuple(map(NormalDist().inv_cdf, probabilities)), rel=1e-14
    )
    null_col = double(None)
    tails = probability.normal_two_sided(null_col), probability.student_two_sided(
        null_col, null_col
    )
    assert evaluate(*tails) == (None, None)
