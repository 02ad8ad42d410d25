"""From raw documents to training sequences, in four stages.

Each stage takes the documents that the one before left, written as Parquet:
rejects by quality, one document for each group of near copies, passages that
an earlier document has, and places in sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.near_duplicates import near_duplicates
from procura.llm.packing import pack, token_pieces
from procura.llm.quality import judge_quality
from procura.llm.queries import END_ID, PIECE_VOCABULARY, SEQUENCE_LENGTH, WORD_VOCABULARY, vocabulary
from procura.llm.repeats import remove_repeats
from procura.llm.storage import stored


# Bytes of text that Spark hands to Python at once; executors hold several such batches for each core.
BATCH_BYTES = "4m"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged.

    Null, empty and short texts do not pass; repeated rows are judged alike.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return judge_quality(docs, vocabulary(PIECE_VOCABULARY).read_bytes()).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, unchanged: that with the smallest id; rows without an id come last.

    Ids may repeat or be null, so a 64-bit fingerprint of id and text tells rows
    apart. Of rows that agree in both, one stays.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text", F.struct("*").alias("doc"))
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")) \
        .groupBy(F.col("doc_id").alias("row_key"), "component_id").count()
    rows = stored(groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key"), "groups")
    first = rows.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first"), F.count("*").alias("n"))
    copies = rows.join(first.where("n > 1"), "component_id").where("row_key != first.row_key").select("row_key")
    repeated = rows.where("count > 1").select("row_key")
    once = keyed.join(copies.union(repeated), "row_key", "left_anti")
    one_of_repeated = keyed.join(repeated.join(copies, "row_key", "left_anti"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.unionByName(one_of_repeated).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 13 words and more that an earlier one has; those with no word left go."""
    left = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("long")).select(docs.columns)


def place_in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of every document, with its sequence and its place there."""
    pieces = token_pieces(docs, vocabulary(WORD_VOCABULARY).read_text(), SEQUENCE_LENGTH, END_ID)
    return pack(stored(pieces, "pieces"), SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", place_in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the result is that of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
