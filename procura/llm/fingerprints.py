"""Document fingerprints by winnowing: few hashes of a text that every longer copied passage keeps.

A text is cut into short runs of letters. Each ``GRAM`` of them in a row give a
hash, and of each ``WINDOW`` hashes in a row the smallest is kept with its place.
So two texts that share ``GRAM + WINDOW - 1`` runs in a row share a kept hash, and
texts that share fewer than ``GRAM`` share none but by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 4, 8
# Letters of one run at most. Runs begin anew after white space, so they agree soon after an edit.
RUN = 4
# Scripts written without blanks: Thai, Lao, kana and ideographs. Each letter is a run of its own.
UNSPACED = "฀-໿぀-鿿"
BETWEEN_RUNS = rf"\s+|(?<=\G\S{{{RUN}}})(?=\S)|(?<=[{UNSPACED}])(?=\S)|(?<=\S)(?=[{UNSPACED}])"
# Characters of a section; sections are winnowed one by one, so that long texts need little memory.
SECTION = 1 << 16
BETWEEN_SECTIONS = rf"(?s)(?<=\G.{{{SECTION}}})"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _without_tail(values: Column, size: int) -> Column:
    """Places at which ``size`` values in a row begin; the first if there are fewer."""
    return F.slice(values, 1, F.greatest(F.size(values) - (size - 1), F.least(F.size(values), F.lit(1))))


def _gram_hashes(runs: Column) -> Column:
    """Per gram, its 32-bit hash and below that its place, counted down so that later ones of equal hash are smaller."""
    return F.transform(_without_tail(runs, GRAM), lambda run, at: F.shiftleft(F.shiftrightunsigned(
        F.xxhash64(run, *[F.get(runs, at + i) for i in range(1, GRAM)]), 32), 16) + (SECTION - 1 - at))


def _least_of_windows(hashes: Column) -> Column:
    return F.array_distinct(F.transform(_without_tail(hashes, WINDOW), lambda value, at: F.least(
        value, *[F.get(hashes, at + i) for i in range(1, WINDOW)])))


def fingerprint(text: Column) -> Column:
    """Kept ``(hash, place)`` pairs of a text, by place.

    Places count runs within a section and rise by ``SECTION`` from one section to
    the next. Null, empty and blank texts keep nothing; a text shorter than a
    gram or a window is one. Equal texts have equal fingerprints, and letter
    case and punctuation count.
    """
    def of_section(section: Column, number: Column) -> Column:
        runs = F.array_remove(F.split(section, BETWEEN_RUNS), "")
        kept = _bound(_bound(runs, _gram_hashes), _least_of_windows)
        return F.transform(kept, lambda k: F.struct(
            F.shiftright(k, 16).alias("hash"),
            (number * SECTION + (SECTION - 1) - k.bitwiseAND(SECTION - 1)).cast("long").alias("place")))

    return F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), BETWEEN_SECTIONS), of_section))


def likeness(left: Column, right: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1; 1 if both are empty."""
    def hashes(kept: Column) -> Column:
        return F.array_distinct(F.transform(kept, lambda k: k.hash))

    sets = F.struct(hashes(left).alias("a"), hashes(right).alias("b"))
    return _bound(sets, lambda s: F.when(F.size(s.a) + F.size(s.b) == 0, 1.0).otherwise(
        2.0 * F.size(F.array_intersect(s.a, s.b)) / F.greatest(F.size(s.a) + F.size(s.b), F.lit(1))))


def as_text(kept: Column) -> Column:
    """A fingerprint as one string: ``hash@place`` in hexadecimal and decimal, joined by blanks."""
    return F.array_join(F.transform(kept, lambda k: F.concat(F.hex(k.hash), F.lit("@"), k.place.cast("string"))), " ")


def shared_places(left: Column, right: Column) -> Column:
    """``(hash, place, other_place)`` wherever two fingerprints keep the same hash: starts of passages they share."""
    return F.flatten(F.transform(left, lambda a: F.transform(
        F.filter(right, lambda b: b.hash == a.hash),
        lambda b: F.struct(a.hash.alias("hash"), a.place.alias("place"), b.place.alias("other_place")))))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, fingerprint)`` of each row of ``(doc_id, text)``; repeated rows and null ids stay."""
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       fingerprint(F.col("text")).alias("fingerprint"))
