"""History of purchase-order items: one validity period per real change, kept up to date load by load.

The extract repeats whole rows and re-extracts items that did not change. A
period begins with a version that differs from the one just before it. Which
versions do depends on the order of extraction, not of arrival: a version that
arrives late may split a period, end one earlier, or join two.

The loads keep two tables. ``versions`` holds every version once and only
grows. ``history`` holds the periods; a load replaces those partitions whose
documents it brings rows for. Documents are partitioned by the leading characters of
their numbers, which are given out in turn, so a load of recent changes rewrites
few partitions however long the history is.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.plans.common import ITEM_KEY
from procura.session import state_dir
from procura.sources import Tables
from procura.sources.schemas import PO_ITEM_COLUMNS
from procura.sources.sinks import read_if_exists

VALUES = [c for c in PO_ITEM_COLUMNS if c not in (*ITEM_KEY, "extracted_at")]
HISTORY_COLUMNS = [*ITEM_KEY, "version", "valid_from", "valid_to", "is_current", "changed_columns", *VALUES]
VERSION_KEY = [*ITEM_KEY, "extracted_at"]
# Documents whose numbers differ in so many last characters at most share a partition.
BLOCK_CHARACTERS = 4


def item_history(po_item: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Validity periods of every item, from all its versions.

    ``valid_to`` is the start of the next period and null for the current one.
    ``changed_columns`` names, in ascending order, what changed at the start of a
    period. Repeated rows count once, and null equals null. ``dealt_by`` names
    columns that are the same in all rows of an item and that rows are already
    partitioned by, so that they need not move again.
    """
    order = Window.partitionBy(*dealt_by, *ITEM_KEY).orderBy("extracted_at")
    first = F.row_number().over(order) == 1
    repeated = ~first & F.col("extracted_at").eqNullSafe(F.lag("extracted_at").over(order))
    versions = po_item.withColumn("repeated", repeated).where("not repeated").drop("repeated")
    differing = F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in sorted(VALUES)])
    changed = versions.withColumns({"first": first, "changed_columns": F.array_compact(differing)}) \
        .where(F.col("first") | (F.size("changed_columns") > 0))
    until = F.lead("extracted_at").over(order)
    return changed.withColumns({
        "version": F.row_number().over(order), "valid_from": F.col("extracted_at"), "valid_to": until,
        "is_current": until.isNull(),
        "changed_columns": F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.col("changed_columns")),
    }).select(*HISTORY_COLUMNS, *[c for c in po_item.columns if c not in PO_ITEM_COLUMNS])


def _documents() -> Column:
    leading = F.expr(f"nullif(left(doc_id, greatest(length(doc_id) - {BLOCK_CHARACTERS}, 0)), '')")
    return F.coalesce(leading, F.lit("other")).alias("documents")


def load_versions(batch: DataFrame, root: str) -> None:
    """Add a batch of item rows to the tables under ``root``.

    A batch may repeat rows, overlap earlier loads, and hold versions older than
    those loaded. Running a load again completes one that broke off: versions
    already written are not written twice, and the periods of all its documents
    are made anew.
    """
    spark = batch.sparkSession
    rows = batch.select(*PO_ITEM_COLUMNS, _documents())
    touched = rows.select("documents").distinct()
    both = rows.withColumn("known", F.lit(False))
    if read_if_exists(spark, f"{root}/versions") is not None:
        known = spark.read.schema(rows.schema).parquet(f"{root}/versions").join(touched, "documents", "left_semi")
        keys = known.select("documents", *VERSION_KEY, F.lit(True).alias("known"))
        both = both.unionByName(keys, allowMissingColumns=True)
    # Rows move once, to the task that writes their documents; all else happens there.
    same = Window.partitionBy("documents", *VERSION_KEY).orderBy(F.desc("known"))
    new = both.repartition("documents").withColumn("place", F.row_number().over(same)).where("place = 1 and not known")
    new.select(*rows.columns).write.mode("append").partitionBy("documents").parquet(f"{root}/versions")
    versions = spark.read.schema(rows.schema).parquet(f"{root}/versions").join(touched, "documents", "left_semi")
    item_history(versions.select(*rows.columns).repartition("documents"), ["documents"]) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("documents").parquet(f"{root}/history")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history as the last load left it."""
    return spark.read.parquet(f"{root}/history").select(*HISTORY_COLUMNS)


def po_item_history_job(spark: SparkSession, base: str, loads: int = 3) -> DataFrame:
    """Load the item log of ``base`` in ``loads`` batches by extraction time into a new history, and return it."""
    po_item = Tables(spark, base).po_item
    at = F.unix_micros("extracted_at")
    cuts = po_item.select(F.percentile_approx(at, [n / loads for n in range(1, loads)])).first()[0] or []
    root = state_dir(spark, f"po_item_history/{uuid4().hex}")
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = po_item if low is None else po_item.where(at > low)
        load_versions(part if high is None else part.where(at <= high), root)
    return read_history(spark, root)
