"""Part lifetime volume and spend across vehicle programmes; substance composition of parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions import slugify, suffix_code
from procura.operators import fill_nulls, latest_per_key, sum_product
from procura.plans.common import records_of
from procura.sources import Tables

SUMMED = ["yearly_volume", "lifetime_volume", "lifetime_spend", "lifetime_spend_eur", "unit_price",
          "net_weight", "gross_weight", "lifetime_years"]


def part_lifetime_spend(program_part: DataFrame, program: DataFrame, variant_usage: DataFrame,
                        variant: DataFrame, plant: DataFrame) -> DataFrame:
    """Yearly volume, lifetime volume and spend per part number across programmes.

    Yearly volume per programme and part is Σ parts per variant × average
    yearly vehicles of the variant. Lifetime volume is that × programme
    years, spend that × unit price, EUR spend that × the programme's rate
    (nulls propagate). Rows collapse to one per part number, summing the
    measures and also unit price, weights and years; the other columns come
    from the row of the lowest programme and part id. The plant code is the
    last four characters of the part's plant label ('INED' means none); the
    plant attributes come from one plant row per code (the smallest system).
    ``pk`` is the part number.
    """
    usage = variant_usage.join(variant, ["program_id", "variant_id"], "left")
    yearly = sum_product(usage, ["program_id", "part_id"], "number_parts_per_variant",
                         "yearly_volume_cars_average", "yearly_volume")
    rows = (program_part.join(yearly, ["program_id", "part_id"], "left")
            .join(program, "program_id", "left")
            .withColumn("lifetime_volume", F.col("yearly_volume") * F.col("lifetime_years"))
            .withColumn("lifetime_spend", F.col("lifetime_volume") * F.col("unit_price"))
            .withColumn("lifetime_spend_eur", F.col("lifetime_spend") * F.col("exchange_rate")))
    first = F.min_by(F.struct("program_id", "part_id", "part_plant"), F.struct("program_id", "part_id"))
    per_part = rows.groupBy("part_number").agg(first.alias("__first"), *[F.sum(c).alias(c) for c in SUMMED])
    per_part = per_part.select("part_number", "__first.program_id", "__first.part_id", "__first.part_plant",
                               *SUMMED)
    per_part = per_part.withColumn("plant_code", suffix_code("part_plant", 4, ("INED",)))
    plants = latest_per_key(plant, ["plant_code"], [F.col("source").asc()]).select(
        "plant_code", "plant_name", "bg_name", "division_name", "subdivision_name")
    return (per_part.join(plants, "plant_code", "left")
            .withColumn("pk", F.col("part_number"))
            .select("pk", "part_number", "program_id", "part_id", "part_plant", "plant_code", "plant_name",
                    "bg_name", "division_name", "subdivision_name", *SUMMED))


def part_substances(composition: DataFrame, part_link: DataFrame, substance: DataFrame,
                    part_text: DataFrame) -> DataFrame:
    """Share and weight of each named substance in each part.

    Composition records say how much of a substance is in a node of a module,
    so they are summed there first; only the sums meet the parts built from
    that node, their texts (the description where there is no article name) and
    the substance's names. A substance without a name keeps the bare prefix.
    The share is a fraction: weight is share times the smallest measured weight.
    Missing numbers count as 0.
    """
    in_node = composition.groupBy("id", "substance_node_id").agg(
        F.sum("substance_percentage").alias("substance_share"), F.min("measured_weight").alias("measured_weight")) \
        .withColumn("substance_weight", F.col("substance_share") * F.col("measured_weight"))

    text = F.when(F.col("article_name").isNull(), F.col("description")).alias("part_text")
    place = ["module_id", "node_id", "part_or_item_number"]
    parts = part_link.select("purchase_reference_key", "bg", *place).distinct() \
        .join(part_text.select(*place, text).distinct(), place, "left") \
        .withColumn("id", F.concat_ws("-", "module_id", "node_id"))

    names = substance.where("synonym is not null").select(
        F.col("node_id").alias("substance_node_id"), slugify("synonym").alias("name")).distinct()
    named = in_node.join(names, "substance_node_id", "left").join(parts, "id", "left")
    return fill_nulls(named.select(
        "purchase_reference_key", F.concat_ws("_", F.lit("part_substance"), "name").alias("substance"), "bg", "node_id",
        "module_id", "part_or_item_number", "substance_node_id", "part_text", "substance_share", "measured_weight",
        "substance_weight"), numeric_value=0)


# --- jobs over a folder of input tables ----------------------------------------------

def part_lifetime_spend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    rows = t["program_record"]
    return part_lifetime_spend(
        records_of(rows, "program_part", "program_id", "part_id", "part_number", "part_plant", "unit_price", "net_weight", "gross_weight"),
        records_of(rows, "program", "program_id", "currency", "lifetime_years", "exchange_rate"),
        records_of(rows, "variant_usage", "program_id", "variant_id", "part_id", "number_parts_per_variant"),
        records_of(rows, "variant", "program_id", "variant_id", "yearly_volume_cars_average"), t.plant)


def part_substances_job(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base)["material_record"]
    return part_substances(
        records_of(rows, "composition", "id", "path", "measured_weight", "substance_node_id", "substance_percentage"),
        records_of(rows, "part_link", "module_id", "node_id", "part_or_item_number", "bg", "purchase_reference_key"),
        records_of(rows, "substance", "node_id", "synonym"),
        records_of(rows, "part_text", "module_id", "node_id", "part_or_item_number", "article_name", "description"))
