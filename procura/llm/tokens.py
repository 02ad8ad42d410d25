"""Encoding whole documents into token ids, and back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.word_bpe import text_encoder
from procura.llm.words import in_steps


def encode_documents(docs: DataFrame, definition: str, ranked: bool = False, decoded: bool = False) -> DataFrame:
    """Token ids of every text, as ``(doc_id, token_ids[, decoded])``.

    ``definition`` is the content of a ``tokenizers`` file with word ends.
    ``token_ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is
    the text that they decode to. Distinct words are encoded once per worker by
    walking their prefix tree, or with ``ranked`` by merging in rank order; both
    give the same ids. No row moves between tasks. A null or empty text has no
    tokens; repeated rows and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value, ranked)
        for batch in in_steps(batches):
            ids = encoder.encode(batch.column("text"))
            columns = {"doc_id": batch.column("doc_id"), "token_ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(map(encoder.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, token_ids binary" + ", decoded string" * decoded
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)
