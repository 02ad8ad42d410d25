"""Streaming jobs over the item extract.

* ``po_item_stream_current`` keeps one current row per item while the
  extract arrives as a stream, in any order and split: the latest version
  per item is a streaming aggregation held in Spark's state store, and
  each micro-batch writes the items it changed (a late older version never
  replaces a newer one).
* ``daily_spend_stream`` keeps EUR spend per system and document day up
  to date: Spark's state store holds the versions of each item. When a newer
  one arrives, the stream emits the old version to be taken off and the new
  one to be added. Both are valued with the same
  closed purchase-order plan as the batch table, and each micro-batch writes
  only the differences it makes to the days it touches.

Both checkpoint to a folder under the session's ``spark.checkpoint.dir``
and key their outputs by the batch id, so a restart resumes exactly where the
last committed batch ended, and a batch that runs again replaces its own output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.plans.common import ITEM_KEY, current_items
from procura.plans.spend import closed_po
from procura.session import state_dir
from procura.sources import Tables
from procura.sources.schemas import PO_ITEM, PO_ITEM_COLUMNS
from procura.sources.sinks import read_if_exists
from procura.sources.tables import table_path

SPEND_CHANGES = "source string, doc_date date, lines long, spend_sum decimal(28,2), valued_lines long"


def item_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The item extract read as a stream with its declared schema.

    ``source`` is a folder of Parquet files; new files are picked up as
    they arrive. A single local file is streamed as the only matching file
    of its folder.
    """
    reader = spark.readStream.schema(PO_ITEM)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def run_current_items_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                             files_per_batch: int | None = None):
    """Start the stream that maintains the current item table under ``root``.

    The latest version per item is a streaming aggregation (the maximum of
    the row ordered by ``extracted_at`` first), held in Spark's checkpointed
    state store; each micro-batch emits only the items it touched, and those
    rows are written as that batch's change set (rewritten whole if the
    batch is replayed after a restart). A row arriving after a newer version
    of its item leaves the state unchanged. Runs until all available input
    is processed (trigger ``availableNow``); returns the finished query.
    """
    others = [c for c in PO_ITEM_COLUMNS if c not in ITEM_KEY and c != "extracted_at"]
    latest = (item_stream(spark, source, files_per_batch)
              .groupBy(*ITEM_KEY)
              .agg(F.max(F.struct("extracted_at", *others)).alias("__v")))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ITEM_KEY, "__v.*").select(*PO_ITEM_COLUMNS) \
            .write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    query = (latest.writeStream.outputMode("update")
             .foreachBatch(write_changes).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_items_table(spark: SparkSession, root: str) -> DataFrame:
    """The current item table: per item the newest row among the emitted change sets."""
    if read_if_exists(spark, f"{root}/changes") is None:
        return spark.createDataFrame([], PO_ITEM)
    changes = spark.read.schema(PO_ITEM).parquet(f"{root}/changes")
    return current_items(changes.select(*PO_ITEM_COLUMNS))


def spend_contributions(items: DataFrame, tables: Tables, cfg: PurchasingConfig) -> DataFrame:
    """Per system and document day: lines, EUR sum and valued lines of these item versions."""
    lines = closed_po(items, tables.po_header, tables.account_assignment, tables.exchange_rate,
                      tables.vendor, tables.plant, cfg)
    return lines.groupBy("source", "doc_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("value_eur").cast(DecimalType(28, 2)).alias("spend_sum"),
        F.count("value_eur").alias("valued_lines"))


def signed_versions(items: DataFrame) -> DataFrame:
    """What a stream of item versions changes: each newest version to be added (sign 1), the one it replaces to be taken off (-1).

    The state of an item is the set of its versions, each with the time of the
    micro-batch that brought it. All rows of a micro-batch share that time, also
    when the batch runs again, so the version that counted before is the newest
    of the earlier batches. A version that comes again or late changes nothing.
    """
    now = F.current_timestamp()
    versions = F.collect_set(F.struct(F.unix_micros("extracted_at").alias("extracted_us"), "plant_code", "net_value",
                                      F.unix_micros("arrived").alias("arrived_us")))
    seen = items.withColumn("arrived", now).groupBy(*ITEM_KEY).agg(versions.alias("versions")).select(
        *ITEM_KEY, F.array_max("versions").alias("newest"),
        F.array_max(F.filter("versions", lambda v: v["arrived_us"] < F.unix_micros(now))).alias("before"))
    changed = F.col("before").isNull() | (F.col("newest.extracted_us") > F.col("before.extracted_us"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("newest").alias("version")),
                     F.struct(F.lit(-1).alias("sign"), F.col("before").alias("version")))
    return seen.where(changed).select(*ITEM_KEY, F.inline(signed)).where("version is not null").select(
        *ITEM_KEY, "sign", "version.extracted_us", "version.plant_code", "version.net_value")


def run_daily_spend_stream(spark: SparkSession, source: str, tables: Tables, root: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           cfg: PurchasingConfig = DEFAULT_CONFIG):
    """Start the stream that writes changes of daily spend under ``root``; returns the finished query.

    A batch costs what it holds: it reads the state of its own items only, and
    writes one row for each system and day that it changes.
    """
    signed = signed_versions(item_stream(spark, source, files_per_batch))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        unused = [F.lit(None).cast(PO_ITEM[c].dataType).alias(c) for c in ("material", "material_group", "order_quantity")]
        parts = []
        for sign in (1, -1):
            items = batch.where(F.col("sign") == sign).select(
                *ITEM_KEY, F.timestamp_micros("extracted_us").alias("extracted_at"), "plant_code", "net_value", *unused)
            added = spend_contributions(items, tables, cfg)
            parts.append(added.select("source", "doc_date", *[
                (sign * F.col(c)).alias(c) for c in ("lines", "spend_sum", "valued_lines")]))
        _total(parts[0].unionByName(parts[1])).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        batch.unpersist()

    query = (signed.writeStream.outputMode("update")
             .foreachBatch(write_changes).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _total(changes: DataFrame) -> DataFrame:
    """Changes added up per system and day, without days on which they cancel out."""
    return changes.groupBy("source", "doc_date").agg(
        F.sum("lines").alias("lines"), F.sum(F.coalesce("spend_sum", F.lit(0))).cast(DecimalType(28, 2)).alias("spend_sum"),
        F.sum("valued_lines").alias("valued_lines")).where("lines != 0 or spend_sum != 0 or valued_lines != 0")


def daily_spend_table(spark: SparkSession, root: str) -> DataFrame:
    """Running spend per system and day; null EUR spend when no line has a value."""
    if read_if_exists(spark, f"{root}/changes") is None:
        changes = spark.createDataFrame([], SPEND_CHANGES)
    else:
        changes = spark.read.schema(SPEND_CHANGES).parquet(f"{root}/changes")
    return _total(changes).select("source", "doc_date", "lines",
                                  F.when(F.col("valued_lines") > 0, F.col("spend_sum")).alias("spend_eur"))


# --- jobs over a folder of input tables ----------------------------------------------

def _fresh_state(spark: SparkSession, name: str) -> tuple[str, str]:
    root = state_dir(spark, f"{name}/{uuid.uuid4().hex}")
    return f"{root}/table", f"{root}/checkpoint"


def po_item_stream_current_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the item extract of ``base`` into a fresh current-state table and return it."""
    root, checkpoint = _fresh_state(spark, "po_item_stream_current")
    run_current_items_stream(spark, table_path(base, "po_item"), root, checkpoint)
    return current_items_table(spark, root)


def daily_spend_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the item extract of ``base`` into fresh daily spend totals and return them."""
    root, checkpoint = _fresh_state(spark, "daily_spend_stream")
    run_daily_spend_stream(spark, table_path(base, "po_item"), Tables(spark, base), root, checkpoint)
    return daily_spend_table(spark, root)
