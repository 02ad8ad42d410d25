"""Row-level table operators: de-duplication, grouping helpers, projections."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

ColumnOrName = Column | str


def _cols(items: Iterable[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


# --- one row per key -------------------------------------------------------------------

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (descending columns for "latest").

    Rows tied on key and order must be identical (an extract log repeats
    whole rows); one of them is kept. Planned as a per-key window with a
    group limit, which Spark applies before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """The first row of each group under ``order``; add every column to ``order``
    that is needed to break ties deterministically."""
    return latest_per_key(df, keys, order)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def attach_group_stats(df: DataFrame, keys: Sequence[str], stats: Mapping[str, Column]) -> DataFrame:
    """Add per-group aggregates to every row; null key values form their own group.

    Planned as a partial (map-side) aggregation and a join back, which
    adaptive execution can split on skewed keys, rather than as a window
    that would hold a hot group in one task.
    """
    grouped = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in stats.items()])
    return null_safe_join(df, grouped, keys, "left")


# --- unions ----------------------------------------------------------------------------

def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from a frame are null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_or_empty(spark: SparkSession, frames: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Bag union of the frames, or an empty table of ``schema`` when there are none."""
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- projections -----------------------------------------------------------------------

def conform_columns(df: DataFrame, mapping: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Select, rename and order columns in one projection: ``(source, target)`` pairs."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def fill_nulls(df: DataFrame, text_value: str = "", text_columns: Sequence[str] = (),
               numeric_value: float | None = None) -> DataFrame:
    """'' (or ``text_value``) for the chosen text columns; ``numeric_value`` for all numeric ones."""
    if text_columns:
        df = df.fillna(text_value, subset=list(text_columns))
    if numeric_value is not None:
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
        if numeric:
            df = df.fillna(numeric_value, subset=numeric)
    return df


def add_null_columns(df: DataFrame, columns: Mapping[str, DataType | str]) -> DataFrame:
    """Set (or add) the given columns to typed nulls."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in columns.items()})


def _clean_name(name: str) -> str:
    kept = re.sub(r"[^A-Za-z0-9_\s]", "", name, flags=re.ASCII)
    words = re.sub("_+", " ", kept).lower().strip()
    return re.sub(r"\s", "_", words, flags=re.ASCII) if kept else "none"


def clean_column_names(df: DataFrame) -> DataFrame:
    """Name every column as ``slug_label`` would write its name: ``a-b`` is ``ab``, ``A b`` is ``a_b``.

    Raises if two columns end up with the same name.
    """
    names = [_clean_name(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after cleaning: {clashes}")
    return df.toDF(*names)


def drop_placeholder_columns(df: DataFrame, name: str = "untitled_column") -> DataFrame:
    """Drop a placeholder column if present."""
    return df.drop(name) if name in df.columns else df


def cast_columns(df: DataFrame, columns: Sequence[str], dtype: DataType | str) -> DataFrame:
    """Cast several columns to one type; values that do not parse become null."""
    return df.withColumns({c: F.col(c).try_cast(dtype) for c in columns})


def booleans_to_strings(df: DataFrame) -> DataFrame:
    """Cast every boolean column to the text 'true' / 'false'."""
    return df.select(*[
        F.col(f.name).cast(StringType()).alias(f.name) if isinstance(f.dataType, BooleanType)
        else F.col(f.name) for f in df.schema.fields
    ])


# --- filters ---------------------------------------------------------------------------

def filter_codes(df: DataFrame, column: str, allow: Sequence[str] | None = None,
                 deny: Sequence[str] | None = None) -> DataFrame:
    """Keep codes in ``allow`` and drop codes in ``deny``; either list drops nulls."""
    c = F.col(column)
    if allow is not None:
        df = df.filter(c.isin(*allow))
    if deny is not None:
        df = df.filter(c.isNotNull() & ~c.isin(*deny))
    return df


def filter_id_range(df: DataFrame, column: str, low: int, high: int, or_prefix: str | None = None) -> DataFrame:
    """Keep text ids that read as an integer strictly between ``low`` and ``high``,
    or that start with ``or_prefix``. Ids that do not parse are dropped, without error."""
    as_number = F.col(column).try_cast("long")
    keep = F.coalesce((as_number > low) & (as_number < high), F.lit(False))
    if or_prefix is not None:
        keep = keep | F.coalesce(F.col(column).startswith(or_prefix), F.lit(False))
    return df.filter(keep)


def exclude_prefixes(df: DataFrame, column: str, prefixes: Sequence[str]) -> DataFrame:
    """Drop nulls and codes starting with any of ``prefixes`` (case-sensitive)."""
    c = F.col(column)
    keep = c.isNotNull()
    for prefix in prefixes:
        keep = keep & ~c.startswith(prefix)
    return df.filter(keep)


# --- aggregations ----------------------------------------------------------------------

def collect_sorted_set(df: DataFrame, keys: Sequence[str], value: ColumnOrName, name: str) -> DataFrame:
    """Ascending distinct non-null values per key."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(v)).alias(name))


def collect_sorted_list(df: DataFrame, keys: Sequence[str], value: ColumnOrName, name: str) -> DataFrame:
    """Ascending non-null values per key, duplicates kept."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(v)).alias(name))


def sum_product(df: DataFrame, keys: Sequence[str], a: str, b: str, name: str) -> DataFrame:
    """Σ a × b per key (for example parts per variant × vehicles per year)."""
    return df.groupBy(*keys).agg(F.sum(F.col(a) * F.col(b)).alias(name))


def composition_totals(df: DataFrame, keys: Sequence[str], share: str, weight: str) -> DataFrame:
    """Total share per key and that share times one (the smallest) measured weight."""
    return (df.groupBy(*keys)
              .agg(F.sum(share).alias(share), F.min(weight).alias(weight))
              .withColumn("substance_weight", F.col(share) * F.col(weight)))


def new_rows(df: DataFrame, previous: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key matches no row of ``previous`` (null keys never match)."""
    return df.join(previous.select(*keys).distinct(), list(keys), "left_anti")


def first_key_date(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Rows whose key first appears on their own ``date_col``, repeats included.

    A row with a null key part never matches an earlier row, so it is kept.
    This is the closed form of an append-only load that writes, batch by
    batch, only keys not written before.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    firsts = (df.filter(complete).groupBy(*keys).agg(F.min(date_col).alias("__first")))
    joined = df.join(firsts, list(keys), "left")
    return joined.filter(~complete | (F.col(date_col) == F.col("__first"))).select(*df.columns)


# --- ordering, ranking, scoping and text lookups ---------------------------------------

def sorted_distinct(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Distinct rows in a business order (the sort runs last, after the distinct)."""
    return df.distinct().orderBy(*_cols(order))


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                  name: str = "rank") -> DataFrame:
    """Dense rank of each row within its group."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(name, F.dense_rank().over(w))


def filter_scope(df: DataFrame, equals: Mapping[str, object] | None = None,
                 after: Mapping[str, object] | None = None) -> DataFrame:
    """Keep rows whose columns equal the given values (one source, language,
    status or flag) and whose dates lie strictly after the given bounds."""
    for column, value in (equals or {}).items():
        df = df.filter(F.col(column) == F.lit(value))
    for column, bound in (after or {}).items():
        df = df.filter(F.col(column) > F.lit(bound))
    return df


def lookup_text(fact: DataFrame, texts: DataFrame, keys: Sequence[str], text_columns: Sequence[str],
                language: str | None = None, language_column: str = "language",
                latest: str | None = None) -> DataFrame:
    """Attach descriptions in one language to ``fact`` by ``keys`` (a left join).

    Texts are de-duplicated within their keys (which include the system,
    so a text shared by two systems stays with each); with ``latest`` only
    the row with the newest value of that column is kept per key. Keys with
    several different texts still fan out, as in the source.
    """
    rows = texts if language is None else texts.filter(F.col(language_column) == F.lit(language))
    rows = rows.select(*keys, *text_columns, *([latest] if latest else []))
    if latest:
        rows = latest_per_key(rows, keys, [F.col(latest).desc_nulls_last(), *[F.col(c) for c in text_columns]])
        rows = rows.drop(latest)
    return fact.join(rows.distinct(), list(keys), "left")
