"""Words of whole Arrow columns of text, as codes and hashes.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; nothing else about it is changed.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one step in a Python worker handles at once.
STEP_BYTES = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are text i's words, as places in ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: list[str]


def split_words(texts: pa.Array) -> Words:
    """Words of each text; a null text has none."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    coded = parts.flatten().dictionary_encode()
    codes, vocabulary = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    starts = parts.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    if "" in vocabulary:  # from blanks at either end of a text
        real = codes != vocabulary.index("")
        starts, codes = np.concatenate([[0], np.cumsum(real)])[starts], codes[real]
    return Words(starts, codes, vocabulary)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word occurrence, the same in every process."""
    if not words.vocabulary:
        return np.array([], np.uint64)
    return pd.util.hash_array(np.array(words.vocabulary, object), categorize=False)[words.codes]


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each run of ``size`` words inside one text, with the run's first place.

    Returns (places of the first words, hashes of the runs).
    """
    if len(hashes) < size:
        return np.array([], np.int64), np.array([], np.uint64)
    joined = hashes[:len(hashes) - size + 1].copy()
    for step in range(1, size):
        joined *= _FACTOR
        joined += hashes[step:len(hashes) - size + 1 + step]
    inside = np.zeros(len(hashes) + 1, np.int64)
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    np.add.at(inside, starts[:-1], counts > 0)
    np.add.at(inside, starts[:-1] + counts, -1 * (counts > 0))
    places = np.flatnonzero(np.cumsum(inside[:-1]))
    return places, joined[places]


def in_steps(batches: Iterable[pa.RecordBatch], column: str = "text",
             limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text, or one row if that alone is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        step = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
    free_memory()


def free_memory() -> None:
    """Give memory that a task no longer needs back to the machine: Python workers outlive their tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)
