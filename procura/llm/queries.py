"""One job per text operation: ``(spark, base)``, where ``base`` holds ``<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.html_text import main_text
from procura.llm.near_duplicates import near_duplicates
from procura.llm.packing import pack, token_pieces
from procura.llm.quality import judge_quality
from procura.llm.repeats import remove_repeats
from procura.llm.storage import shared_folder, stored
from procura.llm.token_rollup import changes, commit, count_tokens, totals
from procura.llm.tokens import encode_documents
from procura.llm.vectors import similar_vectors
from procura.llm.warc import read_archives, with_payload_bytes, write_archives

WORD_VOCABULARY, PIECE_VOCABULARY = "word_bpe_49k.json", "piece_bpe_32k.model"
SEQUENCE_LENGTH, END_ID = 4096, 1
# Pages carry no time of capture; archives need one.
CAPTURE_DATE = "1970-01-01T00:00:00Z"


def vocabulary(name: str, folder: str | None = None) -> Path:
    """A tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def packed_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    definition = vocabulary(WORD_VOCABULARY).read_text()
    pieces = token_pieces(_table(spark, base, "documents"), definition, SEQUENCE_LENGTH, END_ID)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(stored(digests, "pieces"), SEQUENCE_LENGTH)


def token_round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    encoded = encode_documents(_table(spark, base, "documents"), vocabulary(WORD_VOCABULARY).read_text(), decoded=True)
    return encoded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the rest."""
    left = remove_repeats(_table(spark, base, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Group of similar documents that each document belongs to."""
    return near_duplicates(_table(spark, base, "documents"))


def token_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a first load of all documents."""
    counts = count_tokens(_table(spark, base, "documents"), vocabulary(WORD_VOCABULARY).read_text(), WORD_VOCABULARY)
    folder = shared_folder(spark, "token-totals")
    commit(changes(None, stored(counts, "token-counts")), folder, "first-load")
    return totals(spark, folder)


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(_table(spark, base, "documents"), vocabulary(PIECE_VOCABULARY).read_bytes()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "letters_per_token", "byte_share", "symbol_share", "token_entropy")


def web_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    folder = shared_folder(spark, "archives")
    write_archives(_table(spark, base, "pages"), folder, CAPTURE_DATE)
    records = with_payload_bytes(read_archives(spark, folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Number of near copies of every vector, and the group that it belongs to."""
    return similar_vectors(_table(spark, base, "embeddings"))


def page_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
