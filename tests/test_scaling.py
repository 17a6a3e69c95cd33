"""Query plan properties that only matter at scale and that small datasets would not reveal."""

from __future__ import annotations

import inspect
import io
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.operators import joins, profiling
from feedscope.operators.bands import filter_breaches, classify_points
from feedscope.operators.experiments import (
    WEEK_BUCKETS,
    Experiment,
    join_experiment_arms,
    create_experiment_table,
)
from feedscope.operators.filters import filter_by_date
from feedscope.operators.ranking import OrderedGroups
from feedscope.operators.slots import (
    detect_gap_filled_anomalies,
    metric_series,
    slot_metrics,
)
from feedscope.operators.summary import user_feed_daily
from feedscope.plans.ingest import load_event_store, read_event_store
from feedscope.queries import (
    alerts,
    dataset,
    distributions,
    experiments,
    ingest,
    reports,
    resampling,
    summary,
)
from feedscope.session import temporary_settings
from tests.checks import assert_rows, collect_sorted_rows
from tests.tables import make_event, july, make_logs, parse_utc

BATCH_QUERIES = [
    query
    for module in (
        summary,
        ingest,
        reports,
        alerts,
        experiments,
        resampling,
        distributions,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def largest_partition_fraction(rows: DataFrame) -> float:
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query_plans_avoid_unscalable_operators(
    spark, data_dirs, monkeypatch, query
):
    df_class, captured_dfs = type(spark.range(0)), []

    def spy_on(action):
        return lambda rows: captured_dfs.append(rows) or action(rows)

    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        captured_dfs.append(query(spark, data_dirs["tricky"]))
        plans = "".join(map(plan_of, captured_dfs))
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", plans)
    assert not re.findall(
        r"windowspecdefinition\((?:specified|[^,]* (?:ASC|DESC) )", plans
    )


def test_scan_uses_date_filter_pushdown_and_column_pruning(spark, data_dirs):
    plan = plan_of(
        user_feed_daily(
            filter_by_date(dataset.feed(spark, data_dirs["tricky"]), july(26))
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThan\(time,", plan
    )
    assert (
        "user_id:bigint,action:string,time:timestamp,gender:int,age:int,os:string>"
        in plan
    )


def test_experiment_filters_are_pushed_down_to_single_feed_scan(spark, data_dirs):
    plan = plan_of(experiments.welch_ttest(spark, data_dirs["sf0.001"]))
    (pushed_filters,) = re.findall(r"PushedFilters: .*\(time,.*", plan)
    assert "In(exp_group" in pushed_filters and plan.count("feed_actions") == 1


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_experiment_join_on_week_key_keeps_all_matches(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    cycle = timedelta(weeks=WEEK_BUCKETS)
    days = [
        *map(july, range(1, 22)),
        july(9) - cycle,
        july(9) + cycle,
        date(1969, 12, 30),
    ]
    periods = [
        *(
            (july(start), july(start + length))
            for start in (6, 7)
            for length in (-1, 0, 7, 8)
        ),
        (july(20), july(2)),
        (july(8) - cycle, july(10) - cycle),
        (july(9) - cycle, july(9)),
        (date(1969, 12, 20), date(1970, 1, 10)),
        (july(9), date(9000, 1, 1)),
    ]
    feed = make_logs(
        spark, [make_event(user_id, str(day)) for user_id, day in enumerate(days)]
    ).feed
    experiments_df = create_experiment_table(
        spark, [Experiment(*period, 1, 2) for period in periods]
    )
    enrolled_df = join_experiment_arms(
        feed.withColumn("exp_group", (F.col("user_id") % 2 + 1).cast("int")),
        experiments_df,
    )
    assert sorted(
        collect_sorted_rows(enrolled_df.select("experiment_id", "user_id"))
    ) == [
        (experiment_id, user_id)
        for experiment_id, (start_date, end_date) in enumerate(periods, start=1)
        for user_id, day in enumerate(days)
        if start_date <= day <= end_date
    ]
    assert re.search(r"Left keys .*exp_group.*_week", plan_of(enrolled_df))


def test_date_filter_prunes_event_store_partitions(spark, data_dirs, tmp_path):
    load_event_store(dataset.logs(spark, data_dirs["tricky"]), str(tmp_path))
    plan = plan_of(
        filter_by_date(read_event_store(spark, str(tmp_path)).feed, july(26))
    )
    assert re.search(
        r"PartitionFilters: .*event_date.* >= 2022-07-26.* <= 2022-07-26", plan
    )


@pytest.mark.parametrize(("width", "broadcast"), [(1, True), (1000, False)])
def test_lookup_broadcast_depends_on_byte_size_not_row_count(
    spark, monkeypatch, width, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), width))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(joins.join_lookup(spark.range(9), lookup_df, ["id"]))
    assert ("Broadcast" in plan) == broadcast


@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(20_000, numPartitions=40).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = joins.join_lookup(
        skewed_df, spark.range(5).selectExpr("id AS key", "id AS found"), ["key"]
    )
    assert joined_df.count() == 20_000
    assert largest_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_salting_scales_with_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 399)
    skewed_df = spark.range(2000, numPartitions=100).select(
        (F.col("id") * 0).alias("key")
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id AS found")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], lookup_rows=5)
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 2000 and len(sizes) > joins.SALT_BUCKETS


@pytest.mark.usefixtures("as_if_large")
def test_single_group_is_ranked_across_partitions(spark):
    df = spark.range(20_000).selectExpr("0 AS group", "id", "1 AS weight")
    totals_df = OrderedGroups(df, ["group"], ["id"]).with_running_totals("weight")
    assert largest_partition_fraction(totals_df.filter("weight_before = id")) < 0.4


def first_shuffle_partition_count(rows: DataFrame) -> int:
    return int(re.search(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plan_of(rows))[1])


def test_duplicate_count_avoids_hash_aggregation_on_full_rows(spark, data_dirs):
    plan = plan_of(ingest.duplicate_rows(spark, data_dirs["tricky"]))
    assert not re.findall(r"Keys \[\d+\]: .*user_id", plan)
    assert plan.count(") Scan parquet") == plan.count(") Sort") == 2


def test_profile_shuffles_full_rows_once_without_grouping_by_them(spark, data_dirs):
    plan = plan_of(ingest.feed_profile(spark, data_dirs["tricky"]))
    assert not re.findall(r"Keys \[\d+\]: .*user_id", plan)
    assert len(re.findall(r"\) Exchange\nInput .*user_id", plan)) == 1


@pytest.mark.parametrize(("gigabytes", "buffered"), [(70, False), (100, True)])
def test_profile_avoids_buffered_shuffle_when_sorts_fit_in_memory(
    spark, monkeypatch, gigabytes, buffered
):
    monkeypatch.setattr(profiling, "_estimate", lambda *_: (gigabytes * 10**9, []))
    plan = plan_of(profiling.profile_table(spark.range(9)))
    assert (int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) > 200) == buffered


def test_duplicate_count_partitions_scale_with_row_count_and_width(spark, monkeypatch):
    monkeypatch.setattr(profiling, "MIN_TASK_BYTES", 2**19)
    monkeypatch.setattr(profiling, "MAX_TASK_BYTES", 2**20)

    def count_partitions(rows: int, text_length: int) -> int:
        df = spark.range(rows, numPartitions=4).withColumn(
            "text", F.lit("x" * text_length)
        )
        return first_shuffle_partition_count(profiling.count_duplicate_rows(df))

    assert count_partitions(100_000, 1) < count_partitions(100_000, 400) < 200
    assert count_partitions(2_000_000, 1) == 200
    assert count_partitions(8_000_000, 1) > 500


def test_frequent_duplicates_are_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(profiling, "MIN_TASK_BYTES", 2**20)
    df = spark.range(200_000, numPartitions=4).select(
        F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    result = profiling.count_duplicate_rows(df)
    assert_rows(result.collect(), [(200_000, 99_999, 99_999 / 200_000, 100_000)])
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(result)
    )
    assert 100_000 <= sum(map(float, shuffle_row_counts)) < 101_000


def test_outlier_date_distributes_gap_filling_without_changing_alerts(spark, data_dirs):
    logs = dataset.logs(spark, data_dirs["tricky"])
    outlier_df = make_logs(spark, [make_event(1, "2015-01-01")]).feed
    baseline_df, extended_df = (
        slot_metrics(feed, logs.messages, dataset.NOW, fill_gaps=True)
        for feed in (logs.feed, logs.feed.unionByName(outlier_df))
    )
    classified_df = detect_gap_filled_anomalies(extended_df)
    assert (
        largest_partition_fraction(extended_df) < 0.5
        and largest_partition_fraction(classified_df.filter("metric = 'views'")) < 0.5
    )
    is_after_cutoff = F.col("ts") > parse_utc("2022-03-15")
    expected_df = filter_breaches(classify_points(metric_series(baseline_df)))
    assert_rows(
        filter_breaches(classified_df).filter(is_after_cutoff),
        expected_df.filter(is_after_cutoff),
    )
