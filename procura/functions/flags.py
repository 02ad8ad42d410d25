"""Flag, status and verdict expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.functions.text import _col, ColumnOrName, all_digits, strip_whitespace


def is_blocked(posting_block: ColumnOrName = "posting_block",
               purchasing_block: ColumnOrName = "purchasing_block",
               block_function: ColumnOrName = "block_function") -> Column:
    """A vendor is blocked when either block is 'X' or the block function is an
    integer written in digits ('01' yes; 'X', '' and '1.5' no). Never null."""
    return (F.coalesce(_col(posting_block) == "X", F.lit(False))
            | F.coalesce(_col(purchasing_block) == "X", F.lit(False))
            | F.coalesce(all_digits(block_function), F.lit(False)))


def blocked_flag(code: str = "block", **columns: ColumnOrName) -> Column:
    """``code`` for a blocked vendor, else null."""
    return F.when(is_blocked(**columns), F.lit(code))


def one_time_vendor(name: ColumnOrName = "name_1") -> Column:
    """Lower-cased name contains 'one', 'time' and 'vendor', in any order."""
    lowered = F.lower(_col(name))
    return F.coalesce(
        lowered.contains("one") & lowered.contains("time") & lowered.contains("vendor"),
        F.lit(False),
    )


def verdict(ok: Column, skip: Column | None = None) -> Column:
    """Control verdict: null when ``skip`` is true, else 1 when ``ok`` is true, else 0.

    A null ``ok`` is KO and a null ``skip`` is in scope.
    """
    result = F.when(F.coalesce(ok, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    if skip is not None:
        result = F.when(F.coalesce(skip, F.lit(False)), F.lit(None)).otherwise(result)
    return result.cast("int")


def tag_when(c: ColumnOrName, condition: Column, suffix: str) -> Column:
    """Append ``suffix`` to the text where ``condition`` holds."""
    c = _col(c)
    return F.when(F.coalesce(condition, F.lit(False)), F.concat(c, F.lit(suffix))).otherwise(c)


def mask_by_key(value: ColumnOrName, key: ColumnOrName, ids: Iterable[str], token: str) -> Column:
    """Replace ``value`` with ``token`` where ``key`` is one of ``ids`` (exact text)."""
    ids = list(ids)
    return F.when(_col(key).isin(*ids), F.lit(token)).otherwise(_col(value)) if ids else _col(value)


def intercompany_flag(account_group: ColumnOrName, has_vendor: Column, group: str = "Z007") -> Column:
    """'True' for the internal account group, 'False' otherwise, null without a vendor."""
    return F.when(~has_vendor, F.lit(None).cast("string")) \
        .when(F.coalesce(_col(account_group) == group, F.lit(False)), F.lit("True")) \
        .otherwise(F.lit("False"))


def validity_status(start: ColumnOrName, end: ColumnOrName, deleted: ColumnOrName,
                    as_of: dt.date, active: str = "Active", inactive: str = "Pasive") -> Column:
    """``active`` when start <= as_of <= end (both non-null) and not deleted."""
    on = F.lit(as_of)
    is_active = (_col(start) <= on) & (on <= _col(end)) & _col(deleted).isNull()
    return F.when(F.coalesce(is_active, F.lit(False)), F.lit(active)).otherwise(F.lit(inactive))


def live_status_number(status: ColumnOrName) -> Column:
    """The integer that starts a '<n> - <label>' status (surrounding blanks ignored), else null."""
    digits = F.regexp_extract(strip_whitespace(status), r"^([0-9]+)\s*-", 1)
    return F.when(digits != "", digits.try_cast("long"))
