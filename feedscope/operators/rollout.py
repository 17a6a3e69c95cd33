"""Experiment rollout decisions and per-post lift attribution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.events import REACTION_SPLITS, sum_counters
from feedscope.functions.ratios import ratio
from feedscope.operators.bootstrap import POISSON_REPLICATES, poisson_bootstrap
from feedscope.operators.comparisons import (
    PER_METRIC,
    check_sample_ratio,
    unpivot_metrics,
    estimate_pooled_ctr_lift,
)
from feedscope.operators.experiments import (
    ARM_KEY,
    EXPERIMENT_KEY,
    ROLE_COLUMNS,
    bucket_ctr,
    join_experiment_arms,
    linearized_likes,
    with_smoothed_ctr,
)
from feedscope.operators.joins import join_group_stats
from feedscope.operators.reshape import union_by_name
from feedscope.operators.sampling import SEED
from feedscope.operators.significance import (
    ALPHA,
    SIDES,
    mann_whitney,
    side_value,
    welch_ttest,
)
from feedscope.workspace import materialize

# Maps each p-value column to the metric it tests.
_T_TESTS = {
    "p_welch": "ctr",
    "p_smoothed": "smoothed_pooled",
    "p_linearized": "linearized_likes",
    "p_bucket_welch": "bucket_ctr",
}
_RANK_TESTS = {"p_mann_whitney": "ctr", "p_bucket_mann_whitney": "bucket_ctr"}


def rollout_decisions(
    units: DataFrame,
    experiments: DataFrame,
    alpha: float = ALPHA,
    replicates: int = POISSON_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return each experiment's sample ratio check, six p-values, lift and rollout `decision`.

    `bootstrap` indicates whether the treatment's replicate range lies entirely above or below the
    control's. If it does and both bucket tests are significant, the decision is "roll_out" or
    "keep_control" respectively; otherwise it is "inconclusive". A sample ratio mismatch is
    flagged but does not affect the decision.
    """
    units = materialize(units)
    buckets = bucket_ctr(units).withColumnRenamed("ctr", "bucket_ctr")
    rank_test_values = union_by_name(
        unpivot_metrics(units, experiments, ["ctr"]),
        unpivot_metrics(buckets, experiments, ["bucket_ctr"]),
    )
    t_test_values = union_by_name(
        rank_test_values,
        unpivot_metrics(with_smoothed_ctr(units), experiments, ["smoothed_pooled"]),
        unpivot_metrics(linearized_likes(units), experiments, ["linearized_likes"]),
    )
    # Bucket tests require at least two buckets per arm, as in `run_bucket_tests`.
    is_testable = (F.col("metric") == "ctr") | (F.least("n_control", "n_treatment") > 1)
    results = [
        check_sample_ratio(units, experiments, alpha),
        _pivot_p_values(welch_ttest(t_test_values, PER_METRIC), _T_TESTS),
        _pivot_p_values(
            mann_whitney(rank_test_values, PER_METRIC).filter(is_testable), _RANK_TESTS
        ),
        estimate_pooled_ctr_lift(units, EXPERIMENT_KEY, alpha),
        _bootstrap_direction(units, replicates, seed),
    ]
    is_significant = (F.col("p_bucket_welch") < alpha) & (
        F.col("p_bucket_mann_whitney") < alpha
    )
    decision = (
        F.when(is_significant & (F.col("bootstrap") == "higher"), "roll_out")
        .when(is_significant & (F.col("bootstrap") == "lower"), "keep_control")
        .otherwise("inconclusive")
    )
    return reduce(
        lambda left, right: left.join(right, list(EXPERIMENT_KEY), "left"), results
    ).select(
        *(*EXPERIMENT_KEY, "users_control", "users_treatment", "unbalanced"),
        *("p_welch", "p_mann_whitney", "p_smoothed", "p_linearized"),
        *("p_bucket_welch", "p_bucket_mann_whitney"),
        *(
            "lift",
            F.col("lift_low").alias("ci_low"),
            F.col("lift_high").alias("ci_high"),
        ),
        *("bootstrap", decision.alias("decision")),
    )


def post_lift_attribution(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute each post's `contribution` to an experiment's lift in pooled click-through rate.

    The contribution decomposes into a `rate_effect` (change in the post's CTR) and an
    `exposure_effect` (change in its share of views). A post with no views in one arm has only an
    exposure effect. A null `post_id` is treated as its own post. Shares and effects are null
    unless both arms have views.
    """
    counters = {
        f"{name}_{side}": side_value(side, name)
        for side in SIDES
        for name in REACTION_SPLITS
    }
    posts = materialize(
        join_experiment_arms(feed, experiments)
        .filter(F.col("views") + F.col("likes") > 0)
        .withColumns(counters)
        .groupBy(*EXPERIMENT_KEY, "post_id")
        .agg(*sum_counters(*counters))
    )
    both_arms_have_views = F.least(*(F.sum(f"views_{side}") for side in SIDES)) > 0
    arm_views = (
        F.when(both_arms_have_views, F.sum(f"views_{side}")).alias(f"all_{side}")
        for side in SIDES
    )

    def rate_diff(denominator: str) -> Column:
        control, treatment = (
            ratio(f"likes_{side}", f"{denominator}_{side}") for side in SIDES
        )
        return treatment - control

    shares = {f"share_{side}": ratio(f"views_{side}", f"all_{side}") for side in SIDES}
    rate_effect = sum(shares.values()) / 2 * F.zeroifnull(rate_diff("views"))
    return join_group_stats(
        posts, posts.groupBy(*EXPERIMENT_KEY).agg(*arm_views), EXPERIMENT_KEY
    ).select(
        *posts.columns,
        *(share.alias(name) for name, share in shares.items()),
        rate_diff("all").alias("contribution"),
        rate_effect.alias("rate_effect"),
        (rate_diff("all") - rate_effect).alias("exposure_effect"),
    )


def _pivot_p_values(test_results: DataFrame, metrics: dict[str, str]) -> DataFrame:
    p_value_cols = (
        F.max(F.when(F.col("metric") == metric, F.col("p_value"))).alias(name)
        for name, metric in metrics.items()
    )
    return test_results.groupBy(*EXPERIMENT_KEY).agg(*p_value_cols)


def _bootstrap_direction(units: DataFrame, replicates: int, seed: int) -> DataFrame:
    bootstrap_ctrs = poisson_bootstrap(units, replicates, seed)
    ranges = bootstrap_ctrs.groupBy(*ARM_KEY).agg(
        F.min("ctr").alias("least"), F.max("ctr").alias("most")
    )
    (control_min, treatment_min), (control_max, treatment_max) = (
        [F.max(side_value(side, bound)) for side in SIDES]
        for bound in ("least", "most")
    )
    direction = (
        F.when(treatment_min > control_max, "higher")
        .when(treatment_max < control_min, "lower")
        .when(treatment_min <= control_max, "overlap")
    )
    arms = ranges.join(units.select(*ARM_KEY, *ROLE_COLUMNS).distinct(), list(ARM_KEY))
    return arms.groupBy(*EXPERIMENT_KEY).agg(direction.alias("bootstrap"))
