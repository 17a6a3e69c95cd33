"""Two-sample significance tests, computed for any number of comparisons at once.

Each input row has a `value`, and `is_control` and `is_treatment` flags that identify its sample.
Null values are ignored. Tests are two-sided, and differences are control minus treatment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.probability import (
    flush_to_zero,
    normal_two_sided,
    student_two_sided,
)
from feedscope.functions.ratios import ratio
from feedscope.operators.joins import join_group_stats
from feedscope.operators.ranking import OrderedGroups
from feedscope.operators.reshape import union_by_name
from feedscope.workspace import materialize

ALPHA = 0.05
SIDES = ("control", "treatment")


def side_value(side: str, value_col: str = "value") -> Column:
    """Return the value for rows in the given sample ("control" or "treatment"), else null."""
    return F.when(F.col(f"is_{side}"), F.col(value_col))


def mean_and_variance(value: Column) -> tuple[Column, Column]:
    """Return mean and variance aggregates, avoiding floating-point error for constant samples."""
    is_constant = F.min(value) == F.max(value)
    mean = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
    return mean, F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def moments(value: Column, side: str) -> list[Column]:
    """Return the `n_<side>`, `mean_<side>` and `var_<side>` aggregates for a sample."""
    n, (mean, variance) = F.count(value), mean_and_variance(value)
    return [
        n.alias(f"n_{side}"),
        mean.alias(f"mean_{side}"),
        variance.alias(f"var_{side}"),
    ]


def with_p_value(
    results: DataFrame, p_value: Column, alpha: float = ALPHA
) -> DataFrame:
    """Add `p_value` and `rejected` columns; `rejected` is false for undefined tests."""
    rejected = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    return (
        results.withColumn("p_value", p_value)
        .withColumn("p_value", flush_to_zero(F.col("p_value")))
        .withColumn("rejected", rejected)
    )


def welch_from_moments(
    moments_df: DataFrame, sides: Sequence[str] = SIDES, alpha: float = ALPHA
) -> DataFrame:
    """Add Welch's `t`, `df`, `p_value` and `rejected` to the `moments` of two samples.

    The test is undefined if either sample has fewer than two values or both are constant.
    """
    n_a, n_b = (F.col(f"n_{side}") for side in sides)
    mean_a, mean_b = (F.col(f"mean_{side}") for side in sides)
    se_sq_a, se_sq_b = (ratio(f"var_{side}", f"n_{side}") for side in sides)
    se_sq = se_sq_a + se_sq_b
    is_defined = (n_a > 1) & (n_b > 1) & (se_sq > 0)
    t = ratio(mean_a - mean_b, F.sqrt(se_sq))
    dof = ratio(
        se_sq * se_sq,
        ratio(se_sq_a * se_sq_a, n_a - 1) + ratio(se_sq_b * se_sq_b, n_b - 1),
    )
    results = moments_df.withColumns(
        {"t": F.when(is_defined, t), "df": F.when(is_defined, dof)}
    )
    return with_p_value(results, student_two_sided(F.col("t"), F.col("df")), alpha)


def sample_moments(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the `moments` of both samples for each comparison."""
    agg_exprs = (
        moment
        for side in SIDES
        for moment in moments(side_value(side, value_col), side)
    )
    return df.groupBy(*by).agg(*agg_exprs)


def welch_ttest(
    df: DataFrame, by: Sequence[str], value_col: str = "value", alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test for each comparison in a single aggregation."""
    return build_welch_results(sample_moments(df, by, value_col), by, alpha=alpha)


def build_welch_results(
    moments_df: DataFrame,
    by: Sequence[str],
    sides: Sequence[str] = SIDES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run `welch_from_moments` and select the keys, sample sizes, means and test results."""
    stat_cols = [f"{stat}_{side}" for stat in ("n", "mean") for side in sides]
    results = welch_from_moments(moments_df, sides, alpha)
    return results.select(*by, *stat_cols, "t", "df", "p_value", "rejected")


def mann_whitney(
    df: DataFrame, by: Sequence[str], value_col: str = "value", alpha: float = ALPHA
) -> DataFrame:
    """Run the Mann-Whitney U test for each comparison, using exact ranks.

    `u` counts the pairs in which control is greater, with ties counted as half. It is computed
    from cumulative counts over the distinct values, which avoids a cross join and reduces tied
    values to one row. The p-value uses the normal approximation with tie and continuity
    corrections, and is undefined if a sample is empty or all values are tied.
    """
    count_exprs = (F.count(side_value(side, value_col)).alias(side) for side in SIDES)
    value_counts = df.groupBy(*by, value_col).agg(*count_exprs)
    control, treatment = (F.col(side).cast("double") for side in SIDES)
    tie_size = control + treatment
    rank_stats = (
        OrderedGroups(value_counts, by, [value_col])
        .with_running_totals("treatment")
        .groupBy(*by)
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in SIDES),
            F.sum(control * (F.col("treatment_before") + treatment / 2)).alias("u"),
            F.sum(tie_size * tie_size * tie_size - tie_size).alias("ties"),
            F.count_if(tie_size > 0).alias("levels"),
        )
    )
    n_a, n_b = (F.col(f"n_{side}").cast("double") for side in SIDES)
    n, n_pairs = n_a + n_b, n_a * n_b
    u_stddev = F.sqrt(n_pairs / 12 * (n + 1 - ratio("ties", n * (n - 1))))
    z = F.when(
        F.col("levels") > 1, ratio(F.abs(F.col("u") - n_pairs / 2) - 0.5, u_stddev)
    )
    results = rank_stats.withColumn("z", z).drop("ties", "levels")
    return with_p_value(results, normal_two_sided(F.col("z")), alpha)


def apply_benjamini_hochberg(
    tests: DataFrame, by: Sequence[str], fdr: float = ALPHA
) -> DataFrame:
    """Add a `discovery` flag, controlling the false discovery rate at `fdr` per `by` group.

    Implements the Benjamini-Hochberg (1995) procedure. Undefined tests are never flagged and
    don't count towards the number of tests in their group.
    """
    p_value = F.col("p_value")
    key_cols = {"_defined": p_value.isNotNull(), "_key": F.xxhash64(*tests.columns)}
    keyed_tests = materialize(tests).withColumns(key_cols)
    families = OrderedGroups(keyed_tests, [*by, "_defined"], ["p_value", "_key"])
    cutoff = F.max(
        F.when(p_value <= fdr * F.col("i") / F.col("n"), p_value).otherwise(-1)
    )
    cutoffs = families.with_rank().groupBy(*by).agg(cutoff.alias("_cutoff"))
    is_discovery = (p_value.isNotNull() & (p_value <= F.col("_cutoff"))).alias(
        "discovery"
    )
    return join_group_stats(families.rows(), cutoffs, by).select(
        *tests.columns, is_discovery
    )


def combine_tests(
    t_tests: DataFrame, rank_tests: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Union Welch and Mann-Whitney results; both are undefined if a sample has under two values."""
    combined = union_by_name(
        t_tests.withColumns({"test": F.lit("welch"), "statistic": F.col("t")}),
        rank_tests.withColumns(
            {"test": F.lit("mann_whitney"), "statistic": F.col("u")}
        ),
    )
    is_defined = F.col("p_value").isNotNull() & (
        F.least("n_control", "n_treatment") > 1
    )
    return combined.select(
        *by,
        "test",
        "n_control",
        "n_treatment",
        *(
            F.when(is_defined, F.col(name)).alias(name)
            for name in ("statistic", "p_value")
        ),
        (is_defined & F.col("rejected")).alias("rejected"),
    )
