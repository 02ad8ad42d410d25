"""Token totals by source, language and tokenizer, kept up to date from changes.

Totals are additive: a new document adds its tokens, a deleted one takes them
away, and a revised count does both. Each batch of changes is summed to one row
per group and stored under the batch's name; totals are sums over batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.word_bpe import text_encoder
from procura.llm.words import in_steps

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, definition: str, tokenizer: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, n_tokens)`` of every document; a null text has 0 tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value, True)
        for batch in in_steps(batches):
            counts = pa.array([len(ids) // 4 for ids in encoder.encode(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "source", "lang")), counts],
                                             names=["doc_id", "source", "lang", "n_tokens"])

    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text"))]
    return docs.select(columns).mapInArrow(count, "doc_id long, source string, lang string, n_tokens long") \
        .select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed change per group between two states of per-document counts.

    ``before`` is null for a first load. Every row counts, repeated ones and
    those with null groups or ids included, so deletes and revisions need no
    matching of documents: the old rows leave and the new ones arrive.
    """
    def signed(counts: DataFrame, sign: int) -> DataFrame:
        return counts.select(*GROUP, F.lit(sign).cast("long").alias("d_docs"),
                             (sign * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("d_tokens"))

    rows = signed(after, 1) if before is None else signed(after, 1).unionByName(signed(before, -1))
    summed = rows.groupBy(*GROUP).agg(F.sum("d_docs").alias("d_docs"), F.sum("d_tokens").alias("d_tokens"))
    return summed.where("d_docs != 0 or d_tokens != 0")


def commit(changed: DataFrame, folder: str, batch_id: str) -> None:
    """Store one batch of changes. Repeating a batch, after a crash or by mistake, does not count it twice.

    Each attempt is a folder of its own that says how many rows it has, so
    readers leave out attempts that broke off. Nothing is overwritten.
    """
    whole = changed.withColumn("rows", F.count("*").over(Window.partitionBy(F.lit(0))))
    whole.write.parquet(f"{folder}/batch={batch_id}/attempt={uuid4().hex}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches."""
    schema = ("source string, lang string, tokenizer string, d_docs long, d_tokens long, rows long, "
              "batch string, attempt string")
    stored = spark.read.schema(schema).parquet(folder)
    complete = stored.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("rows").alias("rows")) \
        .where("n = rows").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    summed = stored.join(complete, ["batch", "attempt"], "left_semi").groupBy(*GROUP) \
        .agg(F.sum("d_docs").alias("n_docs"), F.sum("d_tokens").alias("n_tokens"))
    return summed.where("n_docs != 0 or n_tokens != 0")
