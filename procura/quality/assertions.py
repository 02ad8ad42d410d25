"""Build-failing output assertions.

Each check returns rows ``(assertion, violations)`` in one aggregation
pass; ``procura.sources.write_snapshot`` refuses to write when any
violation count is above zero, so the previous output stays in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expect_primary_key(df: DataFrame, columns: Sequence[str], name: str = "pk_unique") -> DataFrame:
    """Violations: rows whose key has a null part or occurs more than once."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    per_key = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    bad = F.when(any_null | (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")) \
        .select(F.lit(name).alias("assertion"), "violations")


def expect_non_null(df: DataFrame, columns: Sequence[str], prefix: str = "",
                    suffix: str = "_not_null") -> DataFrame:
    """Violations per column: rows where it is null (one pass for all columns)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "assertion", "violations").select(
        F.concat(F.lit(prefix), F.col("assertion"), F.lit(suffix)).alias("assertion"),
        F.col("violations").cast("long").alias("violations"))


def expect_equals(df: DataFrame, column: str, value, name: str | None = None) -> DataFrame:
    """Violations: rows whose value differs from ``value`` (null differs)."""
    return df.agg(F.count_if(~F.col(column).eqNullSafe(F.lit(value))).cast("long").alias("violations")) \
        .select(F.lit(name or f"{column}_equals").alias("assertion"), "violations")


def expect_in(df: DataFrame, column: str, values: Sequence[str], name: str | None = None) -> DataFrame:
    """Violations: rows whose value is outside ``values``; null counts as outside."""
    ok = F.coalesce(F.col(column).isin(*values), F.lit(False))
    return df.agg(F.count_if(~ok).cast("long").alias("violations")) \
        .select(F.lit(name or f"{column}_in_list").alias("assertion"), "violations")


def assertion_report(*checks: DataFrame) -> DataFrame:
    """Union of assertion results with a ``passed`` flag."""
    report = reduce(lambda a, b: a.unionByName(b), checks)
    return report.withColumn("passed", F.col("violations") == 0)
