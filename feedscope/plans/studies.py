"""End-to-end experiment studies, each of which scans the feed once and writes its result tables.

`arms` is a pair of groups, a and b, and differences are a minus b. Tables are partitioned by a
study name built from the dates and arms, so rerunning a study overwrites only its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.operators import bootstrap, sampling
from feedscope.operators.comparisons import MEANS, PER_METRIC, unpivot_metrics
from feedscope.operators.distributions import (
    estimate_kernel_density,
    compute_histogram,
    fit_qq_line,
    compute_qq_points,
)
from feedscope.operators.experiments import (
    ARM_KEY,
    EXPERIMENT_KEY,
    Experiment,
    arm_sizes,
    arm_summary,
    bucket_ctr,
    add_placeholder_units,
    create_experiment_table,
    linearized_likes,
    with_smoothed_ctr,
    compute_user_ctr,
)
from feedscope.operators.profiling import profile_table
from feedscope.operators.reshape import union_by_name, to_long
from feedscope.operators.rollout import rollout_decisions
from feedscope.operators.significance import (
    ALPHA,
    combine_tests,
    mann_whitney,
    welch_ttest,
)
from feedscope.session import run_concurrently
from feedscope.sources.tables import save_partition, save_result
from feedscope.workspace import materialize

ArmPair = tuple[int, int]


class Study:
    """Per-user metrics and output location shared by a set of comparisons."""

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        first: date,
        last: date,
        pairs: Sequence[ArmPair],
    ) -> None:
        self._spark = feed.sparkSession
        self._folder = folder
        self._name = "_".join([str(first), str(last), *(f"{a}v{b}" for a, b in pairs)])
        comparisons = (Experiment(first, last, *arms) for arms in pairs)
        self.experiments = create_experiment_table(self._spark, comparisons)
        self.units = materialize(compute_user_ctr(feed, self.experiments))

    def save(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a result to this study's partition of a table and read it back."""
        return save_partition(df, f"{self._folder}/{table_name}", study=self._name)

    def save_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent result tables concurrently."""

        def build_and_save(table_name: str) -> DataFrame:
            return self.save(table_name, builders[table_name]())

        return run_concurrently(
            self._spark,
            {
                table_name: partial(build_and_save, table_name)
                for table_name in builders
            },
        )

    def unit_profile(self) -> DataFrame:
        """Profile the columns of the per-user table."""
        return profile_table(
            self.units.select("exp_group", "user_id", "likes", "views", "ctr")
        )

    def aa_design(self, sample_size: int) -> DataFrame:
        """Return each arm's size and mean, and the sample size per A/A replicate."""
        return sampling.aa_design(
            add_placeholder_units(self.units, self.experiments), sample_size
        )


def rename_arm_columns(results: DataFrame) -> DataFrame:
    """Replace `_control` and `_treatment` in column names with `_a` and `_b`."""
    names = (
        name.replace("_control", "_a").replace("_treatment", "_b")
        for name in results.columns
    )
    return results.toDF(*names)


def aa_study(
    feed: DataFrame,
    folder: str,
    first: date,
    last: date,
    arms: ArmPair,
    replicates: int = sampling.AA_REPLICATES,
    sample_size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Validate randomization using the t-test rejection rate on samples of two untreated arms."""
    study = Study(feed, folder, first, last, [arms])
    pvalues = study.save_all(
        aa_pvalues=lambda: sampling.aa_pvalues(
            study.units, replicates, sample_size, seed
        ),
        unit_profile=study.unit_profile,
        arm_sizes=lambda: arm_sizes(study.units),
        ctr_histogram=lambda: compute_histogram(
            study.units, "ctr", EXPERIMENT_KEY, ["exp_group"]
        ),
    )["aa_pvalues"]
    result = sampling.aa_rejection_rate(
        study.aa_design(sample_size), pvalues, replicates
    )
    columns = [
        "users_a",
        "users_b",
        "mean_a",
        "mean_b",
        "sample_size",
        "rejection_rate",
    ]
    return study.save_all(
        aa_result=lambda: rename_arm_columns(result).select(*columns),
        pvalue_histogram=lambda: compute_histogram(pvalues, "p_value", EXPERIMENT_KEY),
    )["aa_result"]


def uniformity_study(
    feed: DataFrame,
    folder: str,
    first: date,
    last: date,
    arms: ArmPair,
    replicates: int = sampling.AA_REPLICATES,
    sample_size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Check that A/A p-values are uniform; return the fraction below each significance level."""
    study = Study(feed, folder, first, last, [arms])
    pvalues = materialize(
        sampling.aa_pvalues(study.units, replicates, sample_size, seed)
    )
    rejection_rates = sampling.aa_uniformity(
        study.aa_design(sample_size), pvalues, replicates
    )

    def build_qq_line() -> DataFrame:
        points = study.save(
            "pvalue_qq_points",
            compute_qq_points(pvalues, "p_value", EXPERIMENT_KEY, "rep"),
        )
        return fit_qq_line(points, "p_value", EXPERIMENT_KEY, ["uniform"])

    return study.save_all(
        pvalue_levels=lambda: rejection_rates.drop(*EXPERIMENT_KEY),
        pvalue_qq_line=build_qq_line,
    )["pvalue_levels"]


def normality_study(
    feed: DataFrame,
    folder: str,
    first: date,
    last: date,
    group: int,
    replicates: int = bootstrap.MEAN_REPLICATES,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Check that an arm's mean CTR is normally distributed, as the t-test assumes.

    Returns the Q-Q line fitted to the bootstrap means; `r` near 1 indicates normality.
    """
    study = Study(feed, folder, first, last, [(group, group)])
    means = materialize(bootstrap.bootstrap_means(study.units, replicates, seed))

    def build_qq_line() -> DataFrame:
        points = study.save(
            "mean_qq_points", compute_qq_points(means, "mean", ARM_KEY, "rep")
        )
        sizes = means.select(*ARM_KEY, "n").distinct()
        line = (
            fit_qq_line(points, "mean", ARM_KEY, ["normal"])
            .drop("n")
            .join(sizes, list(ARM_KEY))
        )
        return line.select("n", "slope", "intercept", "r")

    return study.save_all(
        mean_qq_line=build_qq_line,
        mean_histogram=lambda: compute_histogram(means, "mean", ARM_KEY),
        mean_density=lambda: estimate_kernel_density(means, "mean", ARM_KEY),
    )["mean_qq_line"]


def ab_study(
    feed: DataFrame,
    folder: str,
    first: date,
    last: date,
    arms: ArmPair,
    alpha: float = ALPHA,
    replicates: int = bootstrap.POISSON_REPLICATES,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Compare two arms' raw, smoothed and bucketed CTR using t-tests and rank tests."""
    study = Study(feed, folder, first, last, [arms])
    user_metrics = ["ctr", "smoothed_pooled", "smoothed_ctr_sum"]
    buckets = bucket_ctr(study.units).withColumnRenamed("ctr", "bucket_ctr")
    unpivoted = union_by_name(
        unpivot_metrics(
            with_smoothed_ctr(study.units, most_arms=len(arms)),
            study.experiments,
            user_metrics,
        ),
        unpivot_metrics(buckets, study.experiments, ["bucket_ctr"]),
    )
    bootstrap_replicates = bootstrap.poisson_bootstrap(study.units, replicates, seed)
    tasks = {
        "values": lambda: materialize(unpivoted),
        "draws": lambda: study.save("bootstrap_replicates", bootstrap_replicates),
    }
    metric_values, stored_replicates = run_concurrently(
        feed.sparkSession, tasks
    ).values()

    def run_significance_tests() -> DataFrame:
        rank_test_values = metric_values.filter(
            F.col("metric").isin("ctr", "bucket_ctr")
        )
        results = combine_tests(
            welch_ttest(metric_values, ["metric"], alpha=alpha),
            mann_whitney(rank_test_values, ["metric"], alpha=alpha),
            ["metric"],
        )
        columns = ["test", "metric", "n_a", "n_b", "statistic", "p_value", "rejected"]
        return rename_arm_columns(results).select(*columns)

    def build_histograms() -> DataFrame:
        bootstrap_values = to_long(
            stored_replicates.withColumnRenamed("ctr", "bootstrap_ctr"),
            ARM_KEY,
            ["bootstrap_ctr"],
        )
        return compute_histogram(
            union_by_name(metric_values, bootstrap_values),
            "value",
            PER_METRIC,
            ["exp_group"],
        )

    return study.save_all(
        ab_tests=run_significance_tests,
        bootstrap_overlap=lambda: bootstrap.bootstrap_overlap(
            study.units, stored_replicates
        ),
        unit_profile=study.unit_profile,
        arm_summary=lambda: arm_summary(study.units),
        metric_histograms=build_histograms,
    )["ab_tests"]


def linearization_study(
    feed: DataFrame,
    folder: str,
    first: date,
    last: date,
    pairs: Sequence[ArmPair],
    alpha: float = ALPHA,
) -> DataFrame:
    """Run t-tests on linearized likes and raw CTR for each (control, treatment) pair."""
    study = Study(feed, folder, first, last, pairs)
    units = linearized_likes(study.units, most_experiments=len(pairs))
    groups = study.experiments.select(
        *EXPERIMENT_KEY, "control_group", "treatment_group"
    )

    def join_arm_groups(results: DataFrame) -> DataFrame:
        return groups.join(results, list(EXPERIMENT_KEY)).drop(*EXPERIMENT_KEY)

    metric_values = unpivot_metrics(
        units, study.experiments, ["ctr", "linearized_likes"]
    )
    return study.save_all(
        linearized_tests=lambda: join_arm_groups(
            welch_ttest(metric_values, PER_METRIC, alpha=alpha).drop(*MEANS)
        ),
        linearized_histogram=lambda: join_arm_groups(
            compute_histogram(units, "linearized_likes", EXPERIMENT_KEY, ["exp_group"])
        ),
    )["linearized_tests"]


def decide_rollouts(
    feed: DataFrame,
    experiments: DataFrame,
    folder: str,
    alpha: float = ALPHA,
    replicates: int = bootstrap.POISSON_REPLICATES,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Compute a rollout decision per experiment and overwrite the `rollout_decisions` table."""
    units = compute_user_ctr(feed, experiments)
    decisions = rollout_decisions(units, experiments, alpha, replicates, seed)
    return save_result(decisions, f"{folder}/rollout_decisions")
