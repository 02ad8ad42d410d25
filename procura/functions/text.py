"""Text and code expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filled(c: ColumnOrName) -> Column:
    """Neither null nor the empty string; white space counts as filled."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def join_skip_nulls(sep: str, *cols: ColumnOrName) -> Column:
    """Join values with ``sep``, skipping nulls (two nulls give '')."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def all_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits."""
    return _col(c).rlike(r"\A[0-9]+\z")


def strip_leading_zeros(c: ColumnOrName) -> Column:
    """Remove every leading zero; all zeros give ''."""
    return F.regexp_replace(_col(c), "^0+", "")


def strip_zeros_if_digits(c: ColumnOrName) -> Column:
    """Remove leading zeros only from all-digit text; other text is kept."""
    c = _col(c)
    return F.when(all_digits(c), strip_leading_zeros(c)).otherwise(c)


def pad_code(c: ColumnOrName, width: int = 6, fill: str = "-") -> Column:
    """Right-pad to ``width`` with ``fill``; longer codes are cut to ``width``."""
    return F.rpad(_col(c), width, fill)


def remove_characters(c: ColumnOrName, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def suffix_code(c: ColumnOrName, n: int = 4, blanks: Sequence[str] = ("INED",)) -> Column:
    """Last ``n`` characters (the whole text if shorter); listed sentinels become ''."""
    tail = F.substring(_col(c), -n, n)
    return F.when(tail.isin(*blanks), F.lit("")).otherwise(tail) if blanks else tail


def key_part(c: ColumnOrName, sep: str = "|", index: int = 1) -> Column:
    """The ``index``-th (1-based) token of a compound key; '' when absent."""
    return F.split_part(_col(c), F.lit(sep), F.lit(index))


def extract_code(c: ColumnOrName, codes: Iterable[str]) -> Column:
    """Leftmost of the known ``codes`` found in the text; '' when none."""
    pattern = "(" + "|".join(sorted(codes, key=len, reverse=True)) + ")"
    return F.regexp_extract(_col(c), pattern, 1)


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _slug_kept(c: ColumnOrName) -> Column:
    # Keep only ASCII letters, ASCII digits, '_' and white space.
    return F.regexp_replace(_col(c), r"[^A-Za-z0-9_\s]", "")


def slugify(c: ColumnOrName) -> Column:
    """Lower-case ASCII slug of a text, usable as a key.

    Delete everything but ASCII letters, digits, '_' and white space; turn
    each run of '_' into one space; lower-case; strip white space at both
    ends; replace each remaining white-space character by '_'. Null stays null.
    """
    kept = _slug_kept(c)
    spaced = F.regexp_replace(kept, "_+", " ")
    return F.regexp_replace(strip_whitespace(F.lower(spaced)), r"\s", "_")


def slug_label(c: ColumnOrName) -> Column:
    """As ``slugify``, but 'none' for null text or text the deletion leaves empty."""
    c = _col(c)
    return F.when(c.isNull() | (_slug_kept(c) == F.lit("")), F.lit("none")).otherwise(slugify(c))


def title_words(c: ColumnOrName) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


def strip_upload_prefix(c: ColumnOrName) -> Column:
    """File name after its first '-', or unchanged if it has none."""
    return F.regexp_replace(_col(c), "^[^-]*-", "")


def standardize_case(df: DataFrame, upper: Sequence[str] = (), title: Sequence[str] = ()) -> DataFrame:
    """Upper-case or title-case the listed columns that exist in ``df``."""
    present = set(df.columns)
    changes = {name: F.upper(F.col(name)) for name in upper if name in present}
    changes.update({name: title_words(name) for name in title if name in present})
    return df.withColumns(changes) if changes else df
