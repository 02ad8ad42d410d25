"""Quality rules: simple counts, and how well a public vocabulary fits a text.

A vocabulary learnt on ordinary writing cuts ordinary writing into long, varied
pieces. Symbol runs, tables of fragments, repeated filler and broken encodings
cost more tokens per letter, fall back to bytes or use few different tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.words import Words, in_steps, split_words, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


class Band(NamedTuple):
    """Limits outside which a text is rejected."""

    letters_per_token: float  # least letters and digits for each token
    byte_share: float  # most tokens that are single bytes
    symbol_share: float  # most tokens without a letter or digit
    entropy: float  # least bits per token, by the text's own token frequencies


# By the script of most letters. Vocabularies of mainly Latin text spell other scripts in letters or bytes.
BANDS = {"latin": Band(1.5, 0.05, 0.2, 4.0), "other": Band(0.25, 0.95, 0.3, 3.0)}


class _Vocabulary:
    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(size)])
        self.is_symbol = np.array([not self.is_byte[i] and not any(map(str.isalnum, self.processor.id_to_piece(i)))
                                   for i in range(size)])
        # A lone word-start mark belongs to the word that follows it.
        self.is_symbol[self.processor.piece_to_id("▁")] = False


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> _Vocabulary:
    """One per Python worker and model."""
    return _Vocabulary(model)


def _per_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Sums over each text of a number that belongs to each vocabulary word."""
    return np.diff(np.concatenate([[0], np.cumsum(values[words.codes])])[words.starts])


def _repeated(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text in runs of ``size`` words that the text has at least twice."""
    places, keys = window_hashes(word_hashes(words), words.starts, size)
    owner = np.searchsorted(words.starts, places, "right").astype(np.uint64)
    keys = (keys ^ (keys >> np.uint64(31))) + owner * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(keys)
    twice = places[np.isin(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))]
    inside = np.zeros(len(words.codes), bool)
    for step in range(size):
        inside[twice + step] = True
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[words.starts])


def _repeated_lines(text: str | None) -> int:
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(" \t\x0b\x0c\r"):
            seen.add(line)
    return repeated


def _fertility(words: Words, vocabulary: _Vocabulary) -> tuple[np.ndarray, ...]:
    """Tokens, single-byte tokens, tokens without letters, and bits per token of each text."""
    ids = vocabulary.processor.encode(words.vocabulary) if words.vocabulary else []
    sizes = np.array(list(map(len, ids)), np.int64)
    flat = np.concatenate([np.array([], np.int64), *ids]).astype(np.int64)
    firsts = np.cumsum(sizes) - sizes
    n_tokens = _per_text(sizes, words)

    of_word = sizes[words.codes]
    before = np.cumsum(of_word) - of_word
    tokens = flat[np.repeat(firsts[words.codes] - before, of_word) + np.arange(of_word.sum())]
    text = np.repeat(np.arange(len(n_tokens)), n_tokens)
    keys = np.sort(text * len(vocabulary.is_byte) + tokens)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.array([0])
    counts, owner = np.diff(edges), keys[edges[:-1]] // len(vocabulary.is_byte)
    share = counts / np.maximum(n_tokens, 1)[owner]
    entropy = np.bincount(owner, -share * np.log2(share), len(n_tokens))
    count = [np.bincount(text, kind[tokens], len(n_tokens)) for kind in (vocabulary.is_byte, vocabulary.is_symbol)]
    return n_tokens, *count, entropy


def judge_quality(docs: DataFrame, model: bytes, bands: dict[str, Band] = BANDS) -> DataFrame:
    """``docs`` with quality counts and ``kept``; ``model`` is the content of a ``sentencepiece`` model.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in
    repeated three-word runs), ``n_tokens``, ``letters_per_token``,
    ``byte_share``, ``symbol_share``, ``token_entropy`` and ``kept``, which is
    false if the base failed or a token measure lies outside the band of the
    text's script. Whole texts count. A null or empty text fails; repeated rows
    are judged alike; columns of the same names are replaced and others kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    measures = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, n_tokens long, letters_per_token double, byte_share double, "
                "symbol_share double, token_entropy double, kept boolean")
    names = [part.split()[0] for part in measures.split(", ")]
    own = docs.select([c for c in docs.columns if c.lower() not in names]).withColumn("text", F.col("text").cast("string"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in in_steps(batches):
            texts = batch.column("text")
            words = split_words(texts)
            known = words.vocabulary
            n_words = np.diff(words.starts)
            letters = np.array([len(w) if w.isalnum() else sum(map(str.isalnum, w)) for w in known], np.int64)
            latin = np.array([n if w.isascii() else sum(c.isalnum() and c < "ɐ" for c in w)
                              for w, n in zip(known, letters.tolist())], np.int64)
            symbols = np.array([0 if w.isalnum() else sum(map(w.count, SYMBOLS)) for w in known], np.int64)
            n_letters, repeated = _per_text(letters, words), _repeated(words)
            n_tokens, in_bytes, in_symbols, entropy = _fertility(words, vocabulary)
            total = np.maximum(n_tokens, 1)
            measured = tuple(x.astype(float) for x in (n_letters / total, in_bytes / total, in_symbols / total, entropy))
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            limits = np.where(2 * _per_text(latin, words) >= n_letters, *(np.array(bands[s])[:, None] for s in ("latin", "other")))
            fits = (measured[0] >= limits[0]) & (measured[1] <= limits[1]) & (measured[2] <= limits[2]) & (measured[3] >= limits[3])
            columns = [n_words, _per_text(np.array(list(map(len, known)), np.int64), words), _per_text(symbols, words),
                       np.array(list(map(_repeated_lines, texts.to_pylist())), np.int64), repeated, failed,
                       n_tokens, *measured, ~failed & fits]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)],
                                             names=[*batch.schema.names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), measures])
    return own.mapInArrow(judge, schema)
