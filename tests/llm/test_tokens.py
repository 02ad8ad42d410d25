"""Token ids, packing and token totals, against the tokenizers library and plain Python. All texts are made up."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procura.llm import queries
from procura.llm.packing import pack, plan_sequences, token_pieces
from procura.llm.token_rollup import changes, commit, count_tokens, totals
from procura.llm.tokens import encode_documents
from procura.llm.word_bpe import TextEncoder, text_encoder

TEXTS = ["Hello world", None, "", " \t\n", "don't 12½ ΣΑΣ x\xa0y\x1cz", "a<|endoftext|>b <|startoftext|>",
         "Ça va? Straße İstanbul é", "word " * 30, "日本語 текст 😀😀", "Hello world", "x" * 300]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@pytest.mark.parametrize("ranked", [False, True])
def test_ids_and_text_equal_the_library(definition, library, ranked):
    encoder = text_encoder(definition, ranked)
    for text, ids in zip(TEXTS, encoder.encode(pa.array(TEXTS))):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_only_words_with_other_characters_are_split(definition, monkeypatch):
    encoder, texts, split = TextEncoder(text_encoder(definition, True).bpe), pa.array(["Plain words, don't PLAIN"]), []
    whole = encoder._pieces
    monkeypatch.setattr(encoder, "_pieces", lambda raw: split.append(raw) or whole(raw))
    assert encoder.encode(texts) == text_encoder(definition, False).encode(texts)
    assert split == ["words,", "don't"]


def test_encoding_keeps_repeated_and_null_rows(spark, definition):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = encode_documents(docs, definition, decoded=True).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids) // 4) for r in rows) == [(0, 0), (1, 2), (1, 2)]
    assert encode_documents(docs.limit(0), definition).count() == 0


def test_plan_fills_sequences_without_gaps():
    counts = {10: 3, 7: 5, 4: 9, 3: 20, 1: 2}
    places, found = defaultdict(list), defaultdict(int)
    for length, first, end, sequence, each, offset in plan_sequences(counts, 10):
        for rank in range(first, end):
            places[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
            found[length] += 1
    assert found == counts
    for taken in places.values():
        at = 0
        for offset, length in sorted(taken):
            assert offset == at
            at += length
        assert at <= 10
    assert len(places) <= 1 + -(-sum(n * c for n, c in counts.items()) // 10)


def test_pieces_and_places(spark, definition):
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(TEXTS)], "doc_id long, text string")
    pieces = token_pieces(docs, definition, 16, 1)
    rows = pack(pieces.withColumnRenamed("token_ids", "ids"), 16).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) and all(r.offset + r.length <= 16 for r in rows)
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(r.length == 16 for r in rows if (r.doc_id, r.piece + 1) in {(x.doc_id, x.piece) for x in rows})
    odd = spark.createDataFrame([(1, 0, None), (2, 0, 17), (3, 0, 0), (4, 0, 5)], "doc_id long, piece int, length long")
    assert {r.doc_id: r.offset for r in pack(odd, 16).collect()} == {1: None, 2: None, 3: None, 4: 0}
    assert pack(odd.limit(0), 16).count() == 0
    clashing = pack(odd.selectExpr("*", "'x' part", "'y' rank", "'z' of_length", "0 offset"), 16)
    assert clashing.columns == ["doc_id", "piece", "length", "part", "rank", "of_length", "sequence_id", "offset"]
    assert {(r.part, r.rank, r.of_length) for r in clashing.collect()} == {("x", "y", "z")}


def test_totals_follow_inserts_revisions_deletes_and_repeated_batches(spark, definition, tmp_path):
    def counts(rows):
        docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
        return count_tokens(docs, definition, "v1")

    first = counts([(1, "a", "en", "one two"), (2, "a", "en", "three"), (3, None, None, None)])
    second = counts([(1, "a", "en", "one two three"), (3, None, None, None), (4, "b", "de", "vier")])
    folder = str(tmp_path / "totals")
    commit(changes(None, first), folder, "one")
    commit(changes(None, first), folder, "one")
    commit(changes(first, second), folder, "two")
    found = {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in totals(spark, folder).collect()}
    assert found == {("a", "en"): (1, 3), (None, None): (1, 0), ("b", "de"): (1, 1)}


def test_totals_job_equals_a_direct_count(spark, definition, tmp_path, monkeypatch):
    rows = [(n, f"Document {n} has a few words, and some more.", f"s{n % 30}", "en") for n in range(300)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "shared_folder", lambda spark, label: str(tmp_path / label))
    found = queries.token_totals_job(spark, str(tmp_path)).collect()
    direct = count_tokens(docs, definition, queries.WORD_VOCABULARY).groupBy("source", "lang", "tokenizer").agg(
        F.count("*").alias("n_docs"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens")).collect()
    assert set(map(tuple, found)) == set(map(tuple, direct)) and len(found) == len(direct)
