"""Test that rollout decisions match the individual analyses and follow the decision rule."""

from __future__ import annotations

import pytest

from feedscope.operators.experiments import Experiment, create_experiment_table
from feedscope.plans.studies import decide_rollouts
from feedscope.queries import experiments, experiments_sql
from tests.checks import assert_matches_sql, assert_rows
from tests.tables import make_event, july, make_logs


@pytest.mark.parametrize("tables", ["sf0.01", "tricky", "empty"])
def test_rollout_evidence_matches_individual_analyses(spark, data_dirs, tables):
    decisions_df = experiments.rollout_decision(spark, data_dirs[tables])
    evidence_df = decisions_df.drop("bootstrap", "decision")
    assert (
        assert_matches_sql(
            evidence_df, experiments_sql.ROLLOUT_EVIDENCE, data_dirs[tables]
        )
        > 0
    )
    assert decisions_df.filter("(bootstrap IS NULL) != (lift IS NULL)").isEmpty()


def test_decisions_require_significant_effects_and_rerun_overwrites_table(
    spark, tmp_path
):
    """Group 1 has a far higher CTR than groups 0 and 2, group 3 has one high-CTR user, and 4 is empty."""
    events = [
        make_event(1000 * group + user_index, "2022-07-14", action, exp_group=group)
        for group, user_count in enumerate([200, 200, 200, 1])
        for user_index in range(user_count)
        for action in ["view"] * 8 + ["like"] * (user_index % 3 + 4 * (group % 2))
    ]
    expected = {
        (0, 1): ("higher", "roll_out"),
        (1, 0): ("lower", "keep_control"),
        (0, 2): ("overlap", "inconclusive"),
        (1, 1): ("overlap", "inconclusive"),
        (0, 3): ("higher", "inconclusive"),
        (0, 4): (None, "inconclusive"),
    }
    feed_df = make_logs(spark, events).feed
    experiments_df = create_experiment_table(
        spark, [Experiment(july(13), july(19), *arms) for arms in expected]
    )
    decisions_df = decide_rollouts(feed_df, experiments_df, str(tmp_path))
    expected_rows = [
        (experiment_id, *outcome)
        for experiment_id, outcome in enumerate(expected.values(), start=1)
    ]
    assert_rows(
        decisions_df.select("experiment_id", "bootstrap", "decision"), expected_rows
    )

    decide_rollouts(feed_df, experiments_df.filter("experiment_id = 2"), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "rollout_decisions")).count() == 1
