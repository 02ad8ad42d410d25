"""Purchase-order item log: current versions, reference checks, extract statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.functions import (
    pad_code, remove_characters, slug_label, slugify, suffix_code, unit_price, verdict,
)
from procura.operators import first_key_date, walk_links
from procura.plans.common import DOC_KEY, ITEM_KEY, current_items, one_per_key, unique_rows
from procura.sources import Tables, write_split
from procura.sources.schemas import PO_ITEM_COLUMNS


def po_item_current(po_item: DataFrame) -> DataFrame:
    """One current row per item: the latest extracted version, whole and unchanged.

    Merging batches one after the other gives the same table as one run
    over all rows, because the latest version of a key only depends on the
    set of its versions.
    """
    return current_items(po_item).select(*PO_ITEM_COLUMNS)


def po_item_version_stats(po_item: DataFrame) -> DataFrame:
    """Per system: rows, distinct rows, item keys, keys with several versions, repeats.

    The extract promises that rows equal in key and ``extracted_at`` are
    identical, so distinct rows are counted on those four columns only,
    which keeps the shuffle narrow.
    """
    versions = po_item.groupBy(*ITEM_KEY, "extracted_at").agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(*ITEM_KEY).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__versions"))
    return (per_key.groupBy("source")
            .agg(F.sum("__rows").cast("long").alias("row_count"),
                 F.sum("__versions").cast("long").alias("distinct_rows"),
                 F.count(F.lit(1)).cast("long").alias("keys"),
                 F.count_if(F.col("__versions") > 1).cast("long").alias("multi_version_keys"))
            .withColumn("exact_repeats", F.col("row_count") - F.col("distinct_rows"))
            .select("source", "row_count", "distinct_rows", "keys", "multi_version_keys",
                    "exact_repeats"))


def late_arriving_items(po_item: DataFrame, po_header: DataFrame,
                        cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Extracted item rows per system and extraction month, and how many came late."""
    headers = one_per_key(po_header.filter(F.col("doc_date").isNotNull()), DOC_KEY,
                          ["source", "doc_id", "doc_date"])
    rows = po_item.select("source", "doc_id", "extracted_at").join(headers, DOC_KEY, "inner")
    extracted = F.to_date("extracted_at")
    lag = F.datediff(extracted, F.col("doc_date"))
    return (rows.select("source", F.trunc(extracted, "month").alias("month"), lag.alias("__lag"))
            .groupBy("source", "month")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("__lag") > cfg.late_after_days).alias("late_rows"),
                 F.max("__lag").cast("int").alias("max_lag_days")))


def item_reference_reasons(po_item: DataFrame, po_header: DataFrame, plant: DataFrame) -> DataFrame:
    """Every current item with the ascending list of the checks it fails (maybe empty)."""
    items = current_items(po_item)
    headers = unique_rows(po_header, DOC_KEY).withColumn("__has_header", F.lit(True))
    # The plant master is a fixed-size reference table (tens of rows): broadcast it.
    plants = unique_rows(plant, ["plant_code"]).withColumn("__known_plant", F.lit(True))
    joined = items.join(headers, DOC_KEY, "left").join(F.broadcast(plants), "plant_code", "left")
    bad_value = (F.col("order_quantity").isNull() | F.col("net_value").isNull()
                 | (F.col("net_value") < 0))
    reasons = F.array_sort(F.filter(F.array(
        F.when(F.col("__has_header").isNull(), F.lit("no_header")),
        F.when(F.col("plant_code").isNull(), F.lit("null_plant")),
        F.when(F.col("plant_code").isNotNull() & F.col("__known_plant").isNull(),
               F.lit("unknown_plant")),
        F.when(bad_value, F.lit("bad_value")),
    ), lambda x: x.isNotNull()))
    return joined.select(*PO_ITEM_COLUMNS, reasons.alias("reasons"))


def po_item_reference_check(po_item: DataFrame, po_header: DataFrame, plant: DataFrame) -> DataFrame:
    """Current items failing a reference check, with their reasons."""
    checked = item_reference_reasons(po_item, po_header, plant)
    return checked.filter(F.size("reasons") > 0).select(*ITEM_KEY, "reasons")


def write_item_reference_check(spark: SparkSession, base: str, quarantine: str, clean: str) -> None:
    """Write failing items with reasons to ``quarantine`` and passing items to ``clean``."""
    t = Tables(spark, base)
    checked = item_reference_reasons(t.po_item, t.po_header, t.plant)
    write_split(checked, {quarantine: F.size("reasons") > 0, clean: F.size("reasons") == 0},
                columns={clean: PO_ITEM_COLUMNS})


def material_group_codes(po_item: DataFrame) -> DataFrame:
    """Padded system code, hyphen-free purchase category and conformity per material group."""
    groups = po_item.groupBy("material_group").agg(F.count(F.lit(1)).alias("item_rows"))
    code = pad_code("material_group", 6, "-")
    return groups.select(
        "material_group", code.alias("system_code"),
        remove_characters("material_group", "-").alias("purchase_category"),
        verdict(F.length(code) == 6).alias("conformity_ok"), "item_rows")


def item_text_slugs(po_item: DataFrame) -> DataFrame:
    """Lower-case ASCII slug and label per distinct item short text."""
    texts = unique_rows(po_item, ["short_text"])
    return texts.select("short_text", slugify("short_text").alias("slug"),
                        slug_label("short_text").alias("label"))


def plant_code_from_name(plant: DataFrame) -> DataFrame:
    """Plant code recovered from the end of the plant name, compared with the stated one."""
    name_code = suffix_code("plant_name", 4, ("INED",))
    both = F.col("plant_code").isNotNull() & name_code.isNotNull()
    return plant.select("plant_code", "plant_name", name_code.alias("name_code"),
                        F.when(both, name_code == F.col("plant_code")).alias("matches"))


def contract_chain_roots(po_item: DataFrame) -> DataFrame:
    """Each item with a parent reference, resolved along its chain of parents to the root."""
    nodes = current_items(po_item).select(*ITEM_KEY, "parent_doc", "parent_item")
    walked = walk_links(nodes, ITEM_KEY, ["source", "parent_doc", "parent_item"],
                        start_filter=F.col("parent_doc").isNotNull() & F.col("parent_item").isNotNull())
    return walked.select(*ITEM_KEY, F.col("end_doc_id").alias("root_doc"),
                         F.col("end_item_id").alias("root_item"), F.col("steps").alias("depth"),
                         "broken", "cyclic")


def with_batch_date(po_item: DataFrame) -> DataFrame:
    """Item rows with their load batch: the UTC calendar date of ``extracted_at``."""
    return po_item.withColumn("batch_date", F.to_date("extracted_at"))


def po_item_new_keys_append(po_item: DataFrame) -> DataFrame:
    """Closed form of the append-only load: every row whose key first appears on its
    own batch date, repeats included; rows with a null key part are always kept."""
    return first_key_date(with_batch_date(po_item), ITEM_KEY, "batch_date")


def approx_distinct_materials_per_plant(po_item: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct materials per plant (HyperLogLog++, mergeable map-side)."""
    return po_item.groupBy("plant_code").agg(
        F.approx_count_distinct("material", rsd).cast("double").alias("approx_materials"))


def priced_lines(po_item: DataFrame) -> DataFrame:
    """Current, undeleted items with a price and a positive price unit, with their unit price."""
    lines = current_items(po_item).filter(
        F.col("deleted").isNull() & F.col("net_price").isNotNull() & (F.col("price_unit") > 0))
    return lines.withColumn("unit_price", unit_price())


def approx_unit_price_quantiles(po_item: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate median and 90th percentile unit price per
    material group (a mergeable quantile sketch per group)."""
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (priced_lines(po_item).groupBy("material_group")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
            .select("material_group", "lines", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90")))


def heavy_hitter_materials(po_item: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Materials holding at least ``min_share`` of all item rows, with their share.

    Counting per material is a map-side-combined aggregation, so even the
    hottest material costs one partial count per task; the share is exact.
    """
    total = po_item.select(F.count(F.lit(1))).scalar()
    counts = po_item.filter(F.col("material").isNotNull()).groupBy("material").agg(
        F.count(F.lit(1)).alias("__n"))
    shares = counts.select("material", (F.col("__n") / total).cast("double").alias("approx_share"))
    return shares.filter(F.col("approx_share") >= min_share)


def material_price_range(po_item: DataFrame, po_header: DataFrame) -> DataFrame:
    """Lowest, highest and average unit price per material and document currency."""
    lines = priced_lines(po_item).filter(F.col("material").isNotNull())
    headers = one_per_key(po_header, DOC_KEY, ["source", "doc_id", "currency"])
    joined = lines.select("source", "doc_id", "material", "unit_price").join(headers, DOC_KEY)
    return joined.groupBy("material", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"), F.avg("unit_price").alias("avg_unit_price"))


def exchange_rate_conflicts(exchange_rate: DataFrame) -> DataFrame:
    """Rate keys carrying more than one distinct rate on one day."""
    keys = ["source", "type", "from_currency", "to_currency", "date"]
    return (exchange_rate.groupBy(*keys)
            .agg(F.count_distinct("exchange_rate").alias("rates"),
                 F.min("exchange_rate").alias("min_rate"), F.max("exchange_rate").alias("max_rate"))
            .filter(F.col("rates") > 1))


# --- jobs over a folder of input tables ----------------------------------------------

def po_item_current_job(spark: SparkSession, base: str) -> DataFrame:
    return po_item_current(Tables(spark, base).po_item)


def po_item_version_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return po_item_version_stats(Tables(spark, base).po_item)


def late_arriving_items_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return late_arriving_items(t.po_item, t.po_header)


def po_item_reference_check_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return po_item_reference_check(t.po_item, t.po_header, t.plant)


def material_group_codes_job(spark: SparkSession, base: str) -> DataFrame:
    return material_group_codes(Tables(spark, base).po_item)


def item_text_slugs_job(spark: SparkSession, base: str) -> DataFrame:
    return item_text_slugs(Tables(spark, base).po_item)


def plant_code_from_name_job(spark: SparkSession, base: str) -> DataFrame:
    return plant_code_from_name(Tables(spark, base).plant)


def contract_chain_roots_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_chain_roots(Tables(spark, base).po_item)


def po_item_new_keys_append_job(spark: SparkSession, base: str) -> DataFrame:
    return po_item_new_keys_append(Tables(spark, base).po_item)


def approx_distinct_materials_per_plant_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_materials_per_plant(Tables(spark, base).po_item)


def approx_unit_price_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_unit_price_quantiles(Tables(spark, base).po_item)


def heavy_hitter_materials_job(spark: SparkSession, base: str) -> DataFrame:
    return heavy_hitter_materials(Tables(spark, base).po_item)


def material_price_range_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return material_price_range(t.po_item, t.po_header)


def exchange_rate_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return exchange_rate_conflicts(Tables(spark, base).exchange_rate)


# --- incremental loads -------------------------------------------------------------------

def append_item_batches(po_item: DataFrame, out: str, max_batches: int | None = None) -> list:
    """Append-only load of new item keys, one batch per extraction date.

    Each batch appends every row whose key matches no row appended before
    (rows repeated within the batch all go in). What is new is decided by key,
    never by date, so rows that arrive late for a day already loaded, or from
    another system, still go in. A row with a null key part is new unless the
    output holds the very same row. Running a load again adds nothing, and a
    load that broke off is completed by the next: rows of one key are written
    together, so the output has all of a key's rows or none.

    All pending batches are resolved in one Spark job: of the new rows, each key
    keeps those of its first pending batch. That is exactly what appending the
    batches one by one would write. Returns the batch dates written, at most
    ``max_batches`` of them, oldest first; there is one for each calendar day.
    """
    from procura.sources.sinks import read_if_exists

    new = with_batch_date(po_item)
    written = read_if_exists(po_item.sparkSession, out)
    if written is not None:
        row = F.when(F.greatest(*[F.col(k).isNull() for k in ITEM_KEY]), F.xxhash64(*po_item.columns))
        seen = written.select(*ITEM_KEY).dropna().distinct()
        seen_rows = written.select(row.alias("__row")).dropna().distinct()
        new = new.join(seen, ITEM_KEY, "left_anti").withColumn("__row", row) \
            .join(seen_rows, "__row", "left_anti").drop("__row")
    pending = [r["batch_date"] for r in new.select("batch_date").distinct().orderBy("batch_date").collect()][:max_batches]
    if pending:
        first_key_date(new.filter(F.col("batch_date") <= F.lit(pending[-1])), ITEM_KEY, "batch_date") \
            .repartition(*ITEM_KEY).write.mode("append").parquet(out)
    return pending
