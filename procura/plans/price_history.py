"""How prices develop: periods without a price on contract items, and lasting jumps of what a material costs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.plans.common import DOC_KEY, current_items, order_headers
from procura.plans.contracts import contract_items_job
from procura.plans.prices import material_prices_job
from procura.sources import Tables

CONTRACT_PRICE_TYPE = "PB00"
# A material's prices in different units or currencies can't be compared.
SERIES = ["source", "material", "currency", "order_unit", "price_unit"]
# Months that a price level lasts at least, and what a further level has to save in squared deviations.
LEAST_MONTHS, LEVEL_COST = 3, 0.1


def contract_price_gaps(items: DataFrame, prices: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Longest periods within a contract item's validity on which no price holds.

    Each price is set against the latest end among those that start before it, so
    overlapping and nested prices leave no gap. One more row per item stands for
    the day after its validity. ``kind`` tells where in the validity a gap lies,
    or that there is no price at all.
    """
    open_items = items.where((F.col("doc_type") == cfg.contract_type) & F.col("deleted").isNull() & (F.col("valid_from") <= F.col("valid_to"))) \
        .select("pk", "vendor_id", "material", "plant_code", F.col("valid_from").alias("first_day"), F.col("valid_to").alias("last_day")).distinct()
    periods = prices.where((F.col("condition_type") == CONTRACT_PRICE_TYPE) & F.col("rate").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))) \
        .select(F.col("contract_pk").alias("pk"), "valid_from", "valid_to").distinct()
    inside = open_items.join(periods, "pk").where("valid_from <= last_day and valid_to >= first_day")
    ends = open_items.withColumns({"valid_from": F.date_add("last_day", 1), "valid_to": F.lit(None).cast("date")})
    before = Window.partitionBy("pk").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("valid_to").over(before), F.date_sub("first_day", 1))
    gaps = inside.unionByName(ends).withColumn("gap_from", F.date_add(covered_to, 1)).withColumn("gap_to", F.date_sub("valid_from", 1)) \
        .where("gap_from <= gap_to")
    at_start, at_end = F.col("gap_from") == F.col("first_day"), F.col("gap_to") == F.col("last_day")
    return gaps.select("pk", "vendor_id", "material", "plant_code", "gap_from", "gap_to",
                       (F.datediff("gap_to", "gap_from") + 1).alias("days"),
                       F.when(at_start & at_end, "none").when(at_start, "start").when(at_end, "end").otherwise("middle").alias("kind"))


def level_starts(values: np.ndarray, least: int = LEAST_MONTHS, cost: float = LEVEL_COST) -> list[int]:
    """Places at which a series moves to a new level.

    The series is cut into runs of at least ``least`` points so that the squared
    deviations from the runs' means, plus ``cost`` for each run, are smallest.
    Of equally good cuts, fewer and earlier ones are taken.
    """
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * len(values)
    for end in range(least, len(values) + 1):
        starts = np.arange(end - least + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        for start in starts.tolist():
            if best[start] is None:
                continue
            total, cuts = best[start][0] + max(float(spread[start]), 0.0) + cost, [*best[start][1], start]
            now = best[end]
            if now is None or total < now[0] - 1e-10 or total < now[0] + 1e-10 and (len(cuts), cuts) < (len(now[1]), now[1]):
                best[end] = (total, cuts)
    return best[-1][1][1:] if best[-1] else []


def price_jumps(po_item: DataFrame, po_header: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Months in which the price paid for a material moved to a new level and stayed there.

    Lines become monthly means before their series meet in one row, so a series
    is as long as its months, however many lines it has. Levels are found on
    logarithms: a jump from 1 to 2 counts like one from 100 to 200. Series of
    fewer than two shortest levels have no jump.
    """
    headers = order_headers(po_header, cfg.non_order_types, [*DOC_KEY, "doc_type", "doc_date", "currency"]).drop("doc_type")
    lines = current_items(po_item).where("deleted is null and material is not null and net_price > 0") \
        .select(*DOC_KEY, "material", "order_unit", "price_unit", "net_price").join(headers, DOC_KEY)
    months = lines.groupBy(*SERIES, F.trunc("doc_date", "month").alias("month")).agg(
        F.log(F.sum("net_price").cast("double") / F.count("*")).alias("level"))
    series = months.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("month", "level"))).alias("points")) \
        .where(F.size("points") >= 2 * LEAST_MONTHS)

    def jumps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, months_of, old, new = [], [], [], []
            for row, points in enumerate(batch.column("points").to_pylist()):
                values = np.array([p["level"] for p in points])
                cuts = level_starts(values)
                bounds = [0, *cuts, len(values)]
                means = [float(np.exp(values[a:b].mean())) for a, b in zip(bounds, bounds[1:])]
                rows += [row] * len(cuts)
                months_of += [points[c]["month"] for c in cuts]
                old += means[:-1]
                new += means[1:]
            kept = batch.select(SERIES).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(months_of, pa.date32()), pa.array(old, pa.float64()),
                                              pa.array(new, pa.float64())], names=[*SERIES, "month", "old_price", "new_price"])

    found = series.mapInArrow(jumps, "source string, material string, currency string, order_unit string, price_unit int, "
                                     "month date, old_price double, new_price double")
    return found.withColumn("change", F.col("new_price") / F.col("old_price") - 1)


# --- jobs over a folder of input tables ----------------------------------------------

def contract_price_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_price_gaps(contract_items_job(spark, base), material_prices_job(spark, base))


def price_jumps_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_jumps(t.po_item, t.po_header)
