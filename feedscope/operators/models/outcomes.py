"""User counts by likes and views, the sufficient statistics for the binomial models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.experiments import ARM_KEY
from feedscope.workspace import materialize

# A miss is a view without a like.
OUTCOME_COLUMNS = ("likes", "misses", "views")


def count_outcomes(units: DataFrame) -> DataFrame:
    """Count `users` per arm for each combination of `OUTCOME_COLUMNS`.

    Users with no views or more likes than views are excluded as invalid binomial observations.
    """
    valid_units = units.filter(
        (F.col("views") > 0) & (F.col("likes") <= F.col("views"))
    )
    outcome_counts = valid_units.groupBy(*ARM_KEY, "likes", "views").agg(
        F.count("*").alias("users")
    )
    return materialize(
        outcome_counts.withColumn("misses", F.col("views") - F.col("likes"))
    )


def per_user(value: Column) -> Column:
    """Return an aggregate for the user-weighted mean of `value` over `count_outcomes` rows."""
    return F.sum(F.col("users") * value) / F.sum("users")
