"""Counting the validity intervals that cover a date, per key, without a pair explosion."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_covering_intervals(points: DataFrame, intervals: DataFrame, keys: Sequence[str],
                             point: str, start: str, end: str, name: str = "covering",
                             keep_uncovered: bool = False) -> DataFrame:
    """Add to each point the number of intervals with the same (non-null) keys
    and ``start <= point <= end`` (all non-null).

    Joining points to intervals directly pairs every point of a hot key with
    every interval of that key. Instead:

    1. per key, the range of the points' dates is taken (a map-side
       combined aggregation); intervals of keys without points drop out and
       the others are clamped to that range;
    2. the intervals of a key are folded into a step function of the day
       (+1 at each start, −1 after each end), whose pieces are disjoint and
       whose number per key is bounded by the days in the range;
    3. the pieces are cut into calendar-month buckets and joined to the
       points on key and month, so a point meets at most the ~31 pieces of
       its key and month: the work grows with the data, not its square.
    """
    keys = list(keys)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    ranges = (points.filter(complete & F.col(point).isNotNull()).groupBy(*keys)
              .agg(F.min(point).alias("__lo"), F.max(point).alias("__hi")))
    spans = (intervals
             .filter(complete & F.col(start).isNotNull() & F.col(end).isNotNull()
                     & (F.col(start) <= F.col(end)))
             .select(*keys, start, end)
             .join(ranges, keys, "inner")
             .select(*keys, F.greatest(F.col(start), F.col("__lo")).alias("__s"),
                     F.least(F.col(end), F.col("__hi")).alias("__e"))
             .filter(F.col("__s") <= F.col("__e")))
    steps = F.explode(F.array(
        F.struct(F.col("__s").alias("day"), F.lit(1).alias("d")),
        F.struct(F.date_add("__e", 1).alias("day"), F.lit(-1).alias("d"))))
    deltas = (spans.select(*keys, steps.alias("__step"))
              .groupBy(*keys, F.col("__step.day").alias("__day"))
              .agg(F.sum("__step.d").alias("__d")))
    w = Window.partitionBy(*keys).orderBy("__day")
    pieces = (deltas
              .withColumn("__n", F.sum("__d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("__next", F.lead("__day").over(w))
              .filter((F.col("__n") > 0) & F.col("__next").isNotNull()))
    buckets = pieces.withColumn("__bucket", F.explode(F.sequence(
        F.trunc("__day", "month"), F.trunc(F.date_sub("__next", 1), "month"),
        F.expr("INTERVAL 1 MONTH"))))

    tagged = points.withColumn("__bucket", F.trunc(point, "month"))
    cond = [tagged[k] == buckets[k] for k in keys] + [
        tagged["__bucket"] == buckets["__bucket"],
        buckets["__day"] <= tagged[point], tagged[point] < buckets["__next"],
    ]
    how = "left" if keep_uncovered else "inner"
    joined = tagged.join(buckets.select(*keys, "__bucket", "__day", "__next", "__n"), cond, how)
    return joined.select(*[tagged[c] for c in points.columns],
                         F.coalesce(buckets["__n"], F.lit(0)).cast("long").alias(name))
