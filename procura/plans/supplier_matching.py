"""Which vendor records of all ERP systems belong to the same supplier, from names and addresses alone.

Two records are taken for one supplier if they share two of name, street and
city, or country and VAT number, unless chance could explain it. How likely that is comes
from the data: a name that hundreds of records carry says little together with a
large city, and much together with a street that occurs once. So common names
lose their weight as the table grows, and no list of them is needed.

Records that agree are found by grouping on the shared values, never by
comparing pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions import one_time_vendor
from procura.operators import groups_by_shared_keys
from procura.plans.common import one_per_key
from procura.sources import Tables

# Other records that may agree by accident: above this, shared values do not link.
MOST_BY_CHANCE = 0.25
# Words that say how a company is organised, not which one it is.
LEGAL_FORMS = ("ag", "bv", "co", "gmbh", "inc", "kft", "kg", "llc", "ltd", "ltda", "nv", "oy", "plc", "sa", "sarl", "spa", "srl")


def comparable(text: str) -> Column:
    """A text without case, punctuation and repeated white space; null if nothing is left."""
    letters = F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}\s]", "")
    return F.nullif(F.trim(F.regexp_replace(letters, r"\s+", " ")), F.lit(""))


def comparable_vendors(vendor: DataFrame) -> DataFrame:
    """``(node, name, street, city, country, vat)`` of each record, ready to compare; ``node`` is ``source|vendor_id``.

    The name of a one-time vendor says nothing about who it is, so it is null.
    """
    rows = one_per_key(vendor, ["source", "vendor_id"])
    words = F.filter(F.split(comparable("name_1"), " "), lambda w: ~w.isin(*LEGAL_FORMS))
    name = F.when(~one_time_vendor("name_1"), F.coalesce(F.nullif(F.array_join(words, " "), F.lit("")), comparable("name_1")))
    return rows.select(
        F.concat_ws("|", "source", "vendor_id").alias("node"), "source", "vendor_id", name.alias("name"), comparable("street").alias("street"),
        comparable("city").alias("city"), comparable("country").alias("country"), F.replace(comparable("vat_no"), F.lit(" "), F.lit("")).alias("vat"))


def _shared_values(records: DataFrame, first: str, second: str, total: int) -> DataFrame:
    """``records`` with a ``key`` that those share who share both values, where that is unlikely to be chance.

    Of ``n`` records with the first value, ``(n - 1) * share of the second`` have
    the second too by accident.
    """
    both = records.where(F.col(first).isNotNull() & F.col(second).isNotNull())
    for value, count in ((first, "n_first"), (second, "n_second")):
        both = both.join(records.groupBy(value).agg(F.count("*").alias(count)), value)
    by_chance = (F.col("n_first") - 1) * (F.col("n_second") - 1) / total
    return both.where(by_chance <= MOST_BY_CHANCE).select(
        *records.columns, F.concat_ws("\n", F.lit(f"{first}, {second}"), first, second).alias("key"))


def _unless_they_differ(keyed: DataFrame, third: str) -> DataFrame:
    """``(node, key)`` in which records of one key that differ in a third value are kept apart.

    A missing value contradicts none, but if there are several to choose from, the
    record is left out.
    """
    values = keyed.groupBy("key").agg(F.min(third).eqNullSafe(F.max(third)).alias("agreed"))
    return keyed.join(values, "key").where(F.col("agreed") | F.col(third).isNotNull()).select(
        "node", F.when(F.col("agreed"), F.col("key")).otherwise(F.concat_ws("\n", "key", third)).alias("key"))


def supplier_matching(vendor: DataFrame) -> DataFrame:
    """``(source, vendor_id, supplier_group, records)``: the group of records held to be one supplier, and its size.

    ``supplier_group`` is the smallest ``source|vendor_id`` of the group. Ids
    only name records: neither they nor master-data ids or payees decide who
    belongs together. A record without a partner is its own group.
    """
    records = comparable_vendors(vendor).checkpoint()
    total = max(records.count(), 1)
    # Names at one address may differ by a slip of the pen.
    sounding = records.withColumn("sound", F.soundex(F.split("name", " ")[0]))
    keys = reduce(DataFrame.union, [
        _shared_values(records, "name", "street", total).select("node", "key"),
        _shared_values(records, "vat", "country", total).select("node", "key"),
        _unless_they_differ(_shared_values(records, "name", "city", total), "street"),
        _unless_they_differ(_shared_values(sounding, "street", "city", total), "sound")])

    groups = groups_by_shared_keys(records.select("node"), keys).checkpoint()
    sizes = groups.groupBy("group").agg(F.count("*").alias("records"))
    return records.select("node", "source", "vendor_id").join(groups, "node").join(sizes, "group").select(
        "source", "vendor_id", F.col("group").alias("supplier_group"), "records")


def matching_quality(groups: DataFrame, vendor: DataFrame) -> DataFrame:
    """One row: how many pairs are grouped, belong together by ``master_id``, and both; with precision and recall.

    Pairs are counted from the sizes of groups. Records without ``master_id`` are left out.
    """
    known = one_per_key(vendor.where("master_id is not null"), ["source", "vendor_id"], ["source", "vendor_id", "master_id"])
    both = groups.join(known, ["source", "vendor_id"]).groupBy("supplier_group", "master_id").agg(F.count("*").alias("n"))

    def pairs(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0)).cast("long").alias(name))

    counts = pairs(both.groupBy("supplier_group").agg(F.sum("n").alias("n")), "grouped_pairs").crossJoin(
        pairs(both.groupBy("master_id").agg(F.sum("n").alias("n")), "true_pairs")).crossJoin(pairs(both, "right_pairs"))
    return counts.withColumns({"precision": F.try_divide("right_pairs", "grouped_pairs"), "recall": F.try_divide("right_pairs", "true_pairs")})


# --- jobs over a folder of input tables ----------------------------------------------

def supplier_matching_job(spark: SparkSession, base: str) -> DataFrame:
    return supplier_matching(Tables(spark, base).vendor)


def supplier_matching_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the groups against the master-data ids that some records carry."""
    return matching_quality(supplier_matching_job(spark, base), Tables(spark, base).vendor)
