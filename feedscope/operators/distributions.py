"""Data for distribution charts: histograms, densities, quantiles and Q-Q plots.

Each function summarizes one `column` within each `by` group and ignores null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedscope.functions.probability import (
    flush_to_zero,
    normal_density,
    normal_quantile,
)
from feedscope.functions.ratios import ratio
from feedscope.operators.joins import join_group_stats
from feedscope.operators.ranking import OrderedGroups
from feedscope.operators.reshape import explode_records, repartition_across_cores
from feedscope.workspace import materialize

DISTRIBUTIONS = ("normal", "uniform")
PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def value_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Count the rows with each distinct `value`. Rates are ratios of small counts and often repeat."""
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.groupBy(*by, F.col(column).cast("double").alias("value")).count()


def compute_histogram(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    split: Sequence[str] = (),
    bins: int | None = None,
) -> DataFrame:
    """Compute the `count` and `probability` of each non-empty, equal-width bin.

    The samples defined by `split` share their group's bins. Unless `bins` is given, the bin count
    is the larger of the Sturges and Freedman-Diaconis estimates, using exact quartiles.
    """
    sample_keys = [*by, *split]
    counts = OrderedGroups(value_counts(df, column, sample_keys), by, ["value", *split])
    window = Window.partitionBy(*by)
    sample_stats = (
        counts.with_running_totals("count")
        .groupBy(*sample_keys, "count_total")
        .agg(
            F.sum("count").alias("size"),
            F.min(F.min("value")).over(window).alias("lo"),
            F.max(F.max("value")).over(window).alias("hi"),
            (_quantile(0.75, window) - _quantile(0.25, window)).alias("iqr"),
        )
    )
    lo = F.col("lo")
    value_range = F.col("hi") - F.col("lo")
    num_bins = F.col("bins")
    target_bins = (
        F.lit(bins)
        if bins
        else _auto_bin_count(F.col("count_total"), value_range, F.col("iqr"))
    )
    bin_specs = sample_stats.withColumn(
        "bins", F.when(value_range > 0, target_bins).otherwise(1).cast("long")
    )
    bin_index = F.least(
        num_bins - 1, F.floor(ratio(num_bins * (F.col("value") - lo), value_range))
    )
    return (
        join_group_stats(counts.rows(), bin_specs, sample_keys)
        .withColumn("bin", bin_index)
        .groupBy(
            *sample_keys,
            "bin",
            "bins",
            (lo + F.col("bin") * value_range / num_bins).alias("bin_low"),
        )
        .agg(
            F.sum("count").alias("count"),
            ratio(F.sum("count"), F.max("size")).alias("probability"),
        )
    )


def estimate_kernel_density(
    df: DataFrame, column: str, by: Sequence[str], points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth, from the minimum to the maximum.

    Every value contributes to every grid point, but duplicate values are evaluated once. Groups
    with fewer than two distinct values are omitted.
    """
    values = materialize(df.select(*by, column))
    bandwidth = F.stddev_samp(column) * F.pow(F.count(column), -1 / 5)
    group_stats = values.groupBy(*by).agg(
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        bandwidth.alias("bandwidth"),
    )
    lo = F.col("lo")
    hi = F.col("hi")
    h = F.col("bandwidth")
    kernel_sum = F.sum(
        F.col("count") * normal_density((F.col("x") - F.col("value")) / h)
    )
    counts = repartition_across_cores(value_counts(values, column, by))
    return (
        join_group_stats(counts, group_stats.filter(lo < hi), by)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", lo + F.col("point") * (hi - lo) / (points - 1))
        .groupBy(*by, "point", "x", "bandwidth")
        .agg(flush_to_zero(kernel_sum / F.sum("count") / h).alias("density"))
    )


def compute_qq_points(
    df: DataFrame, column: str, by: Sequence[str], id_col: str
) -> DataFrame:
    """Return each value's rank `i` and uniform and normal quantiles at Filliben's (1975) position.

    `id_col` is a unique column used as a tie-breaker, so a frequent value can span several tasks.
    """
    non_null_df = df.filter(F.col(column).isNotNull()).select(*by, column, id_col)
    i, n = F.col("i"), F.col("n")
    plotting_position = (
        F.when(2 * i == n + 1, 0.5)
        .when(i == n, F.pow(0.5, 1 / n))
        .when(i == 1, 1 - F.pow(0.5, 1 / n))
        .otherwise((i - 0.3175) / (n + 0.365))
    )
    return (
        OrderedGroups(non_null_df, by, [column, id_col])
        .with_rank()
        .select(*by, "i", column, plotting_position.alias("uniform_quantile"))
        .withColumn("normal_quantile", normal_quantile(F.col("uniform_quantile")))
    )


def fit_qq_line(
    points: DataFrame,
    column: str,
    by: Sequence[str],
    distributions: Sequence[str] = DISTRIBUTIONS,
) -> DataFrame:
    """Fit a least-squares line to `compute_qq_points` output and compute the correlation.

    Groups whose values are all equal are omitted.
    """
    quantiles = explode_records(
        {"distribution": name, "quantile": F.col(f"{name}_quantile")}
        for name in distributions
    )
    stddev_product = F.stddev_pop(column) * F.stddev_pop("quantile")
    return (
        points.select(*by, column, quantiles)
        .groupBy(*by, "distribution")
        .agg(
            F.count("*").alias("n"),
            F.regr_slope(column, "quantile").alias("slope"),
            F.regr_intercept(column, "quantile").alias("intercept"),
            F.least(
                ratio(F.covar_pop(column, "quantile"), stddev_product), F.lit(1.0)
            ).alias("r"),
            (F.min(column) < F.max(column)).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def approx_quantiles(
    df: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate quantiles of several columns with mergeable sketches, within about n/10000 in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n"),
            F.percentile_approx(F.col(metric).cast("double"), fractions, 10_000).alias(
                "values"
            ),
        )
        for metric in metrics
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    return (
        df.groupBy(*by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*by, F.inline("sketches"))
        .select("*", quantiles.alias("pct", "value"))
        .select(*by, "metric", "pct", "n", "value")
    )


def _quantile(fraction: float, window: WindowSpec) -> Column:
    """Compute the exact, linearly interpolated quantile from value counts with running totals."""
    position = (F.col("count_total") - 1) * fraction
    lower, upper = (
        F.max(F.max(F.when(F.col("count_before") <= index, F.col("value")))).over(
            window
        )
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position % 1)


def _auto_bin_count(n: Column, value_range: Column, iqr: Column) -> Column:
    # The bit length of n - 1 is ceil(log2(n)), without the floating-point error of a logarithm.
    sturges = F.length(F.bin(n - 1)) + 1
    return F.greatest(sturges, F.ceil(ratio(value_range * F.pow(n, 1 / 3), 2 * iqr)))
